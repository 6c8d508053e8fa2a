"""Column expressions for text, URLs, HTML, JSON, numbers and times."""
