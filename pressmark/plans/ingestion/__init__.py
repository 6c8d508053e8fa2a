"""Table ingestion from versioned storage, SQLite files and the upstream database."""
