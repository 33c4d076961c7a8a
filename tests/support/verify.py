"""Validate a plan's result against its reference SQL, brute-force implementation or invariants."""

import duckdb
from pyspark.sql import DataFrame

from hearsay.plans import has_reference_sql, read_reference_sql
from tests.support.brute_force import EXPECTED
from tests.support.guarantees import INVARIANT_CHECKS
from tests.support.tables import ALL_TABLES, assert_rows_equal, collect_tuples


def verify_result(name: str, result: DataFrame, tables_dir) -> None:
    if has_reference_sql(name):
        with duckdb.connect() as connection:
            for table in ALL_TABLES:
                connection.read_parquet(table.path(tables_dir)).create_view(table.name)
            expected = connection.sql(read_reference_sql(name)).to_arrow_table()
        assert result.columns == expected.column_names
        assert_rows_equal(result, collect_tuples(expected))
    elif name in EXPECTED:
        assert_rows_equal(result, EXPECTED[name](tables_dir))
    else:
        INVARIANT_CHECKS[name](collect_tuples(result), tables_dir)
