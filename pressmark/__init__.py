"""Spark analytics jobs for a data publisher's editorial database."""

__version__ = "0.1.0"
