"""Load the SQL files stored alongside the query modules."""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    return name in _FILES


def sql_for(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining ``other.sql`` as a subquery for each ``{{ other }}``."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{ (\w+) \}\}", lambda match: f"(\n{sql_for(match[1])})", template
    )
