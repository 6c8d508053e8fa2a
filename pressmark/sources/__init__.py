"""Readers and writers for table folders, versions, SQLite files, upstream databases and exports."""
