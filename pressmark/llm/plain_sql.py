"""DuckDB statements that state the results of some corpus jobs plainly. The tests compare the two."""

from pathlib import Path

REPEATED_LINE_COUNTS = (
    Path(__file__).with_name("repeated_line_counts.sql").read_text(encoding="utf-8")
)
RANKED_DOCUMENTS = (
    Path(__file__).with_name("ranked_documents.sql").read_text(encoding="utf-8")
)
