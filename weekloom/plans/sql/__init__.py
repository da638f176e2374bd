"""DuckDB SQL equivalents of the named queries, used to verify their results independently.

A file that starts with ``-- uses: a, b AS c`` can reference those statements from ``shared/`` as CTEs. In
the statements, the structs s, a and g hold the key segments of a series, an assortment and a group.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"-- uses: (.*)")


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL equivalent."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def _collect_shared_ctes(statement: str, ctes: dict[str, str]) -> None:
    uses_match = _USES_PATTERN.match(statement)
    for dependency in uses_match[1].split(", ") if uses_match else ():
        source, _, alias = dependency.partition(" AS ")
        shared_sql = (
            files(__name__)
            .joinpath("shared", f"{source}.sql")
            .read_text(encoding="utf-8")
        )
        _collect_shared_ctes(shared_sql, ctes)
        ctes.setdefault(alias or source, shared_sql)


def build_equivalent_sql(query_name: str) -> str:
    """Build a self-contained SQL statement over the input tables that returns the rows of the named query."""
    statement = (
        files(__name__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")
    )
    ctes: dict[str, str] = {}
    _collect_shared_ctes(statement, ctes)
    definitions = ",\n".join(
        f"{name} AS (\n{body})" for name, body in {**ctes, "result": statement}.items()
    )
    return f"WITH {definitions}\nSELECT * FROM result"
