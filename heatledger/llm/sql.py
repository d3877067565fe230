"""DuckDB SQL reference implementations of the queries with the same names, independent of Spark."""

from pathlib import Path

REPEATED_PASSAGES_SQL = (
    Path(__file__).with_name("repeated_passages.sql").read_text(encoding="utf-8")
)
ARCHIVED_PAGES_SQL = (
    Path(__file__).with_name("archived_pages.sql").read_text(encoding="utf-8")
)
