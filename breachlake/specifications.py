"""Reference queries in plain DuckDB SQL that independently define each job's expected output.

The queries live in the ``sql`` folder next to each package's jobs, are named after the job, and
read the data folder's tables by name. They favor clarity over speed, and the tests compare job
output against them. A directive such as ``-- uses: stored_sheet AS delivery, valid_rows`` makes
other queries available as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def exists(name: str) -> bool:
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Return the named query as a self-contained statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    body = _resolve_dependencies(name, ctes)
    if not ctes:
        return body
    cte_definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})"


def _resolve_dependencies(name: str, ctes: dict[str, str]) -> str:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
        for entry in directive.split(", "):
            dependency, _, alias = entry.partition(" AS ")
            ctes.setdefault(
                alias or dependency, _resolve_dependencies(dependency, ctes)
            )
    return _USES_DIRECTIVE_PATTERN.sub("", sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
