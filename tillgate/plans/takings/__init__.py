"""Sales and payment analytics for the clubs."""
