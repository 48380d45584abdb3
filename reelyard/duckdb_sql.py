"""Plain SQL statements of what the queries compute, in DuckDB's dialect, for cross-checking them.

Each statement lies in the ``sql`` folder beside the code it describes and reads the raw tables as views
of the same name. ``{{other}}`` stands for another statement as a subquery.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def find_sql_files() -> dict[str, Path]:
    """The file of every statement, by name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """One statement, with the statements that it builds on filled in."""
    text = find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda include: f"(\n{load_sql(include[1])})", text)
