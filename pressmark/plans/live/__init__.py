"""Streaming tables that are updated incrementally as files arrive."""
