"""Data quality audits for the stored tables and their cleaning and attribution rules."""
