"""Link validation and link graph analysis."""
