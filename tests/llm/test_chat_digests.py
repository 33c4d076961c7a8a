import duckdb
import pytest

from hearsay.llm.chat_digests import CHAT_DIGESTS_SQL, digest_chats
from hearsay.llm.corpus import CONVERSATIONS
from tests.support.tables import assert_rows_equal, write_rows


def assert_digests_match_sql(spark, tables_dir):
    """Check the digests against the DuckDB reference query and return them. Each turn is one message event."""
    turns_df = CONVERSATIONS.load(spark, tables_dir)
    events_df = turns_df.selectExpr(
        "*",
        "monotonically_increasing_id() AS message_id",
        "0 AS seq",
        "'message' AS kind",
    )
    with duckdb.connect() as conn:
        conn.read_parquet(CONVERSATIONS.path(tables_dir)).create_view("conversations")
        expected = conn.sql(CHAT_DIGESTS_SQL).fetchall()
    digests_df = digest_chats(events_df)
    assert_rows_equal(digests_df.drop("formatted_chars"), expected)
    return digests_df


@pytest.fixture
def uses_python(capsys):
    def plan_has_map_in_arrow(df) -> bool:
        df.explain()
        return "MapInArrow" in capsys.readouterr().out

    return plan_has_map_in_arrow


def test_digests_match_reference_sql_without_python_udfs(spark, data_root, uses_python):
    assert not uses_python(assert_digests_match_sql(spark, data_root / "sf0.001"))


def test_large_conversations_are_digested_incrementally(spark, tmp_path, uses_python):
    # Synthetic data: two 9 MB conversations, one with three small parts, and a short one.
    rows = [
        (conv_id, turn, ("user", "assistant")[i % 2], f"{i}é</s>" + "x" * padding)
        for conv_id, n_turns, padding in (
            (None, 3000, 3000),
            (1, 3000, 3000),
            (2, 200, 5),
            (3, 4, 5),
        )
        for i, turn in enumerate([*reversed(range(n_turns)), *[None] * (n_turns > 4)])
    ]
    write_rows(CONVERSATIONS.path(tmp_path), CONVERSATIONS, rows)
    assert uses_python(assert_digests_match_sql(spark, tmp_path))


def test_empty_input(spark, tmp_path):
    write_rows(CONVERSATIONS.path(tmp_path), CONVERSATIONS, [])
    assert_digests_match_sql(spark, tmp_path)
