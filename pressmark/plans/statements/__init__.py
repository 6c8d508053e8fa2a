"""Execution of user-supplied SQL."""
