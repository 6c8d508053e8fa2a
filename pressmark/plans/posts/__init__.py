"""Post unification and content extraction."""
