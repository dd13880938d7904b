"""Data quality reports on malformed, duplicate, late and out-of-range data."""
