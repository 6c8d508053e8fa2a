"""Schema validation for JSON columns."""
