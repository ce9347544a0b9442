"""Load the companion `.sql` files that provide reference implementations of the queries.

They run on DuckDB against views named after the input tables, and favor clarity over performance.
The tests compare every query with its definition, and analysts can use them to validate an extract.

A file declares its dependencies with a `-- uses: a, b` header. A file with the header
`-- mid-month of: a` evaluates definition `a` with `cycle.last_day` set to the cut-off day.
"""

import re
from functools import cache
from pathlib import Path

from claimsieve.run_window import RunWindow


def list_definition_names() -> list[str]:
    """Return the names of all definitions, including helpers that have no matching query."""
    return sorted(_find_sql_files())


def sql_definition(name: str) -> str:
    """Return a self-contained SQL statement for the definition `name`."""
    return with_definitions(f"SELECT * FROM {name}", name)


def sql_script(name: str) -> str:
    """Like `sql_definition`, but materialize `name` and each of its dependencies as a temporary table.

    Use this for the few queries that are too complex for DuckDB to plan as a single statement.
    """
    steps = [
        f"CREATE OR REPLACE TEMP TABLE {table} AS\n{sql};"
        for table, sql in _resolve_definitions((name,), {}, {}).items()
    ]
    return "\n".join([*steps, f"SELECT * FROM {name}"])


def with_definitions(statement: str, *names: str, **overrides: str) -> str:
    """Prefix `statement` with CTEs for the definitions in `names` and their transitive dependencies.

    Each entry in `overrides` replaces the definition of the same name, which it can reference as `original`.
    """
    return _build_cte_query(statement, names, {}, overrides)


def _build_cte_query(
    statement: str,
    names: tuple[str, ...],
    base_ctes: dict[str, str],
    overrides: dict[str, str],
) -> str:
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})"
        for name, sql in _resolve_definitions(names, base_ctes, overrides).items()
    )
    return f"WITH {ctes}\n{statement}"


def _resolve_definitions(
    names: tuple[str, ...], base_ctes: dict[str, str], overrides: dict[str, str]
) -> dict[str, str]:
    """Return the SQL for `names` and their transitive dependencies, in topological order."""
    resolved = dict(base_ctes)

    def resolve(name: str) -> None:
        if name in resolved:
            return
        sql = _find_sql_files()[name].read_text()
        for dependency in _parse_header(sql, "uses"):
            resolve(dependency)
        for monthly_name in _parse_header(sql, "mid-month of"):
            sql = _build_cte_query(
                sql,
                (monthly_name,),
                {"cycle": f"SELECT {RunWindow().cutoff_day} AS last_day\n"},
                overrides,
            )
        resolved[name] = (
            f"WITH original AS (\n{sql}) {overrides[name]}\n"
            if name in overrides
            else sql
        )

    for name in names:
        resolve(name)
    return resolved


def _parse_header(sql: str, directive: str) -> list[str]:
    return [
        name
        for line in re.findall(rf"^-- {directive}: (.+)$", sql, re.MULTILINE)
        for name in line.split(", ")
    ]


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
