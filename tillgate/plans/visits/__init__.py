"""Jobs that load and maintain the visit and client tables."""
