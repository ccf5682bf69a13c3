"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

Each package keeps its statements in ``sql/<name>.sql``. They favour clarity over scalability,
and a ``${name}`` placeholder references another statement, such as ``star_facts``.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a SQL statement by name, recursively expanding its placeholders."""
    return expand_placeholders(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the named statement."""
    return re.sub(r"\$\{(\w+)\}", lambda match: load_statement(match[1]), sql)
