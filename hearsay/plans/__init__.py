"""Predefined reports and jobs that run on a directory of collector tables.

Each plan is a function of `(spark, tables_dir)` that returns a DataFrame. Plans that write output use
a new scratch directory and return the data read back from it. To set the paths, call the job directly.
"""

from importlib.resources import files

_SQL_DIR = files(__name__) / "sql"


def has_reference_sql(plan_name: str) -> bool:
    return (_SQL_DIR / f"{plan_name}.sql").is_file()


def read_reference_sql(plan_name: str) -> str:
    """Return a plan's independent DuckDB SQL reference implementation, which queries views named after the tables.

    The queries in `sql/` favour clarity and correctness over performance. They may use the common
    table expressions in `definitions.sql`.
    """
    definitions, statement = (
        (_SQL_DIR / f"{stem}.sql").read_text("utf-8")
        for stem in ("definitions", plan_name)
    )
    return f"{definitions}\nSELECT * FROM (\n{statement})"
