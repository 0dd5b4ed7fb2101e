"""Business jobs: reports, loads, views, stored aggregates and report suites.

Each report is a function of the loaded tables; each ``*_job`` function takes
``(spark, folder)`` where ``folder`` holds the stored tables as Parquet.
Reference SQL for a report, written for any SQL engine that can read the same
tables under their stored names, lies in ``plans/sql/<name>.sql``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text stored as ``plans/sql/<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
