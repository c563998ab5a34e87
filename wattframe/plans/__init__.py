"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the project tables as ``<name>.parquet``. A job reads only the
tables it needs, with their declared schemas, and leaves execution to the caller.
Reference SQL for a job, where its result can be stated in SQL, sits beside it as
``<job>.sql`` and is read with :func:`reference_sql`.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns, over views named as the tables."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
