"""Approximate aggregations using sketches whose size is independent of the row count."""
