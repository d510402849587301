"""Jobs: each reads the tables of a data folder and returns the DataFrame of one step.

Every job has the signature ``job(spark, root, cfg=DEFAULT) -> DataFrame``.  Where a
step's result can be stated in plain SQL, a ``<job>.sql`` file beside its module states
it over views named after the tables; the test suite runs it on DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement that restates job ``name``, from the ``.sql`` file beside its code."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
