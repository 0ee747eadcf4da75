"""Reference SQL of the reports, one ``<report>.sql`` per report.

Each file states in plain SQL (DuckDB dialect, tables as views under their
names, reference date 2024-07-01) what the report of the same name returns.
The test suite runs them against the same tables and compares.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
