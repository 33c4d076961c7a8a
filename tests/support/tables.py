"""Helpers for converting small tables between Python, Parquet and Spark, and comparing their rows."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearsay.sources import tables

ALL_TABLES = [
    value for value in vars(tables).values() if isinstance(value, tables.Table)
]


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_rows(path, table: tables.Table, rows) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table.schema, rows), path)
    return str(path)


def frame(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def read_rows(tables_dir, table: tables.Table) -> list[dict]:
    return pq.read_table(table.path(tables_dir)).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _row_sort_key(row: tuple) -> list[str]:
    return [f"{value:.6g}" if isinstance(value, float) else str(value) for value in row]


def _same(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_rows_equal(result: DataFrame, expected) -> None:
    """Assert that the result contains exactly the expected rows, ignoring order."""
    actual = sorted(collect_tuples(result), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)
