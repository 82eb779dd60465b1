"""Reference implementations of the queries in DuckDB SQL, used as expected results in tests.

Each ``<query>.sql`` is in the same package as its query function and reads the input tables by
name. An ``{other}`` placeholder expands to ``other.sql`` as a subquery. SQL cannot fit an isolation
forest, so statements that need one read raw scores from ``forest_scores(employee_id, raw_score)``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_expected_sql(name: str) -> bool:
    return name in _SQL_FILES


def expected_sql(name: str) -> str:
    """Return the named query's reference SQL with placeholders expanded recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )


def needs_forest_scores(name: str) -> bool:
    """Return whether the reference SQL reads ``forest_scores`` in addition to the input tables."""
    return "forest_scores" in expected_sql(name)
