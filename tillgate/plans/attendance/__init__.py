"""Hourly and daily club occupancy and visit volume."""
