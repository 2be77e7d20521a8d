import math
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rotorwatch.llm.queries import shard_assignments
from rotorwatch.llm.sharding import (
    assign_shards,
    permute,
    row_number_at,
    unpermute,
    write_shards,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    read_stored_rows,
    sorted_rows,
    with_conflicting_columns,
)


def expected_shard_slots(n_rows: int, n_shards: int) -> list[tuple]:
    return sorted(
        (position % n_shards, position // n_shards) for position in range(n_rows)
    )


@pytest.mark.parametrize("size", [1, 2, 5, 64, 65, 10_001])
def test_permute_is_bijective_and_unpermute_inverts_it(spark, size):
    permuted_df = spark.range(size).withColumn(
        "place", permute(F.col("id"), size, seed=7)
    )
    rows = permuted_df.withColumn(
        "back", unpermute(F.col("place"), size, seed=7)
    ).collect()
    assert sorted(row.place for row in rows) == list(range(size)) and all(
        row.back == row.id for row in rows
    )


@pytest.mark.parametrize("size", [3, 82, 1000])
def test_permute_matches_reference_feistel_cycle_walk(spark, size):
    modulus = math.ceil(math.sqrt(size))

    def compute_round_hash(round_no: int, half: int) -> int:
        state = 42
        for value in (
            struct.pack("<q", 7),
            struct.pack("<i", round_no),
            struct.pack("<q", half),
        ):
            state = xxh64_intdigest(value, state)
        return state - (state >> 63 << 64)

    def cycle_walk(index: int) -> int:
        left, right = divmod(index, modulus)
        for round_no in range(1, 9):
            left, right = right, (left + compute_round_hash(round_no, right)) % modulus
        position = left * modulus + right
        return position if position < size else cycle_walk(position)

    positions = spark.range(size).select(permute(F.col("id"), size, seed=7)).collect()
    assert [position for (position,) in positions] == list(map(cycle_walk, range(size)))


def test_positions_are_uncorrelated_with_input_order_neighbours_and_other_seeds(spark):
    positions_df = spark.range(5000).select(
        *(permute(F.col("id"), 5000, seed) for seed in (1, 2))
    )
    first, second = np.array(positions_df.collect()).T
    assert (
        np.abs(
            np.corrcoef([first, second, np.arange(5000), np.roll(first, 1)])[0, 1:]
        ).max()
        < 0.05
    )


def test_assigns_contiguous_slots_and_preserves_document_text(spark, corpus_dir):
    rows = shard_assignments(spark, str(corpus_dir)).collect()
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    }
    assert {row[:3] for row in rows} == {
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert sorted((row.shard, row.slot) for row in rows) == expected_shard_slots(
        len(texts), 40
    )


def test_edge_case_row_assignments_are_independent_of_partitioning(spark, as_if_large):
    rows = make_edge_case_rows()
    sharded_df = assign_shards(make_documents_df(spark, rows), 4)
    assert sorted_rows(sharded_df) == sorted_rows(
        assign_shards(make_documents_df(spark, rows[::-1], partitions=7), 4)
    )
    assert sorted_rows(sharded_df.select("doc_id", "text", "source")) == sorted_rows(
        rows
    )
    assert sorted(
        sorted_rows(sharded_df.select("shard", "slot"))
    ) == expected_shard_slots(len(rows), 4)
    ids = [
        row.doc_id
        for row in sharded_df.orderBy("row_number").select("doc_id").collect()
    ]
    assert ids == [*sorted(ids[:-2]), None, None]
    assert sharded_df.filter(
        row_number_at(F.col("shard"), F.col("slot"), len(rows), 4)
        != F.col("row_number")
    ).isEmpty()


def test_heavily_duplicated_row_is_spread_across_partitions_and_shards(
    spark, as_if_large
):
    sharded_df = assign_shards(
        make_documents_df(
            spark, [(0, "same")] * 900 + [(n, "other") for n in range(1, 101)], 8
        ),
        10,
    )
    duplicates = (
        sharded_df.filter("doc_id = 0")
        .select("shard", F.spark_partition_id())
        .collect()
    )
    assert (
        min(Counter(shard for shard, _ in duplicates).values()) > 75
        and len({partition_id for _, partition_id in duplicates}) > 3
    )


def test_handles_conflicting_columns_empty_input_and_invalid_shard_count(spark):
    docs = make_documents_df(spark, [(1, "a"), (2, "b")])
    sharded_df = assign_shards(
        with_conflicting_columns(docs, "Shard", "slot", "row_number"), 40
    )
    assert_conflicting_columns_preserved(sharded_df)
    assert sorted_rows(sharded_df.select("shard", "slot")) == [(0, 0), (1, 0)]
    assert assign_shards(docs.limit(0), 40).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(docs, 0)


def test_shard_files_are_in_slot_order(spark, as_if_large, tmp_path):
    write_shards(
        assign_shards(
            make_documents_df(spark, [(n, f"text {n}") for n in range(300)]), 3
        ),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(100))
