"""DuckDB reference SQL: an independent statement of what some queries return.

Each ``<query>.sql`` file holds one statement over the raw tables, registered
as views under their own names (``yellow_trips``, ``taxi_zones``, ...).
``unified_trips.sql`` is prepended as a common table expression, so a query can read
the unified bag directly.  Tests run these statements in DuckDB and
compare them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_BLOCKS = ("unified_trips",)


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``, with the shared block prepended."""
    body = _strip_comments(_text(name))
    ctes = ",\n".join(f"{b} AS (\n{_strip_comments(_text(b))}\n)" for b in _BLOCKS)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = [
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    ]
    return sorted(n for n in names if n not in _BLOCKS)


def reference_queries() -> dict[str, str]:
    """Every query's full DuckDB statement, by query name."""
    return {name: reference_sql(name) for name in reference_names()}
