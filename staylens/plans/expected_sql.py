"""Plain SQL statements of what some queries return, kept beside the queries as ``sql/<name>.sql``.

They are written for an embedded SQL engine over the five source tables registered as views
under their own names, and serve as independent statements of the expected results in tests.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL text stating what query ``name`` returns."""
    return resources.files("staylens.plans").joinpath("sql", f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    """Names of the queries that have a SQL statement."""
    folder = resources.files("staylens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
