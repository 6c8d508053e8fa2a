"""Building, validating, publishing and exporting snapshots."""
