"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Results are
materialized as Parquet in the shared directory, so losing an executor recomputes at most part of one stage.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.llm.decontamination import drop_contaminated
from rotorwatch.llm.mixing import assign_cyclic_weights, mix_sources
from rotorwatch.llm.queries import SHARDS, SOURCE_WEIGHTS, quality_model
from rotorwatch.llm.sharding import assign_shards, write_shards
from rotorwatch.llm.simhash import SimHash, drop_near_duplicates
from rotorwatch.parallel import ensure_min_partitions
from rotorwatch.session import build_session
from rotorwatch.sources.tables import read_table
from rotorwatch.workspace import materialize_from


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality and abusive documents using a model trained on the ``labels`` table.

    Rows are classified independently, and null text is treated as empty. If there are no labels, all rows are kept.
    """
    docs = ensure_min_partitions(docs)
    return quality_model(docs, read_table(spark, sf_dir, "labels")).filter(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id (nulls last) in each SimHash cluster.

    Exact duplicate rows share a cluster, as do all null and blank texts.
    """
    return drop_near_duplicates(
        ensure_min_partitions(docs), SimHash(shingle_words=3, max_distance=3)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table, even with different numbers, names or units.

    Each row is checked independently on its text. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match source weights 5, 2, 1, assigned cyclically with the null source last.

    Each row appears at most three times. Null and empty texts have size 0. Duplicate rows are sampled independently.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``row_number``, ``shard`` and ``slot``. Every row, even a null or duplicate, gets its own slot."""
    return assign_shards(docs, SHARDS)


# All stages read untruncated text, pass other columns through unchanged, and return empty output for empty input.
STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix with shard and slot assignments."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_from(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and shard a corpus."
    )
    parser.add_argument(
        "data_dir",
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("out_dir", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir), args.out_dir)


if __name__ == "__main__":
    main()
