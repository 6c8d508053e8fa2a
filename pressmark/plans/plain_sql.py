"""Load the DuckDB SQL files stored alongside the jobs."""

from __future__ import annotations

import re
from pathlib import Path

USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
REPLACE_DIRECTIVE = re.compile(r"^-- with (\w+) as (\w+)$", re.MULTILINE)


def _read_sql_file(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/{name.split()[0]}.sql"):
        return path.read_text(encoding="utf-8")
    raise FileNotFoundError(f"no statement is called {name}")


def _dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in USES_DIRECTIVE.findall(_read_sql_file(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_dependencies(direct_dep), direct_dep)
        )
    )


def _prepend_ctes(ctes: list[str], statement: str) -> str:
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def plain_sql(name: str) -> str:
    """Build a self-contained statement from ``NAME.sql``, prepending its ``-- uses:`` dependencies as CTEs.

    A dependency listed as ``OTHER as ALIAS`` uses the alias as its CTE name.
    A ``-- with OTHER as TABLE`` directive replaces that table with the result of ``OTHER.sql``, in dependencies too.
    """
    overrides = REPLACE_DIRECTIVE.findall(_read_sql_file(name))
    ctes = [f"{table} AS (FROM {source})" for source, table in overrides]
    ctes += [
        f"{dep.split()[-1]} AS MATERIALIZED (\n{_read_sql_file(dep)})"
        for dep in _dependencies(name)
    ]
    return _prepend_ctes(
        [
            f"{source} AS MATERIALIZED (\n{_read_sql_file(source)})"
            for source, _ in overrides
        ],
        _prepend_ctes(ctes, _read_sql_file(name)),
    )
