"""Plain DuckDB statements of what the queries return, which the tests compare them with.

Each lies in the ``sql`` folder of its query's package. They read the exported tables as views,
aim to be obviously right rather than fast, and use each other by writing ``{{name}}``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    """The names of all statements, including those that only serve others."""
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """A self-contained statement."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` by that statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda use: f"(\n{load_statement(use[1])})", sql)
