"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py TABLES_DIR OUTPUT

Each stage takes `(spark, docs, tables_dir)` and processes the full output of the previous stage. Every stage
except the last preserves its input columns, whatever they are, and empty input produces empty output.
No stage truncates text, regardless of its length.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from hearsay.llm.corpus import BENCHMARK, DOCUMENTS, materialise, workspace
from hearsay.llm.decontamination import drop_contaminated
from hearsay.llm.line_dedup import drop_similar_lines
from hearsay.llm.lsh_forest import drop_near_duplicates
from hearsay.llm.packing import pack_sequences, explode_pieces
from hearsay.llm.plans import EOS_TOKEN_ID
from hearsay.llm.repetition import RepetitionThresholds, drop_repetitive
from hearsay.runtime import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop short and repetitive documents, including null and empty texts. Duplicate rows get the same result."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop near-duplicates of earlier lines, then drop documents that become too short as a result.

    Null and empty texts pass through unchanged. Rows with the same id and text receive the same edits.
    """
    return drop_similar_lines(docs, min_words_left=RepetitionThresholds().min_words)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Duplicate rows form one cluster, as do all empty texts."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop all rows of any document that contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, BENCHMARK.load(spark, tables_dir))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all rows into sequences and return each piece's token ids and position. Null text yields only EOS."""
    return explode_pieces(pack_sequences(docs, EOS_TOKEN_ID))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the documents in `tables_dir`, materialising intermediate results as Parquet."""
    docs = DOCUMENTS.load(spark, tables_dir)
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, tables_dir))
        return materialise(final_stage(spark, docs, tables_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "tables_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
