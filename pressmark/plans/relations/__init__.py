"""Foreign key and tag relationships."""
