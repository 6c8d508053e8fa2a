"""Models trained on the catalogue to help editors classify, tag and categorize content."""
