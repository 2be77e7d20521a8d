import math
import random

import pytest
from pyspark.sql import functions as F

from rotorwatch.llm.queries import nearest_vectors
from rotorwatch.llm.queries_sql import NEAREST_VECTORS
from rotorwatch.llm.vector_search import quantize, top_k
from tests.llm.corpus import sorted_rows, with_conflicting_columns
from tests.support import assert_matches_sql


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<long>")


def reference_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def drop_null_rows(rows: list[tuple]) -> list[tuple]:
        return [
            (row_id, tuple(vector))
            for row_id, vector in rows
            if None not in (row_id, vector, *(vector or ()))
        ]

    results = []
    for query_id, query in set(drop_null_rows(queries)):
        scores = [
            (sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in drop_null_rows(candidates)
        ]
        neighbors = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neighbors, 1)
        ]
    return results


def test_nearest_vectors_matches_brute_force_sql(spark, corpus_dir):
    result = nearest_vectors(spark, str(corpus_dir))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_matches_sql(result, NEAREST_VECTORS, corpus_dir)


@pytest.mark.parametrize("k", [1, 150])
def test_top_k_handles_duplicate_vectors_across_blocks_and_passes(
    spark, as_if_large, k
):
    rng = random.Random(k)
    rows = [
        (n, [3, 3, -1] if n % 3 == 0 else [rng.randint(-4, 4) for _ in range(3)])
        for n in range(300)
    ]
    result = top_k(
        vectors(spark, rows[::2]),
        vectors(spark, rows),
        k,
        block_bytes=2500,
        bits_per_pass=3,
    )
    assert sorted_rows(result) == sorted_rows(reference_top_k(rows[::2], rows, k))


def test_top_k_handles_malformed_vectors_duplicates_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [-5]),
        (2, []),
        (3, [-1, -1, 7]),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
    ]
    df = with_conflicting_columns(
        vectors(spark, rows), "score", "rank", "query_id", "serial", "vector"
    )
    assert sorted_rows(top_k(df, df, 10)) == sorted_rows(
        reference_top_k(rows, rows, 10)
    )


def test_top_k_is_exact_beyond_double_precision_and_rejects_long_overflow(spark):
    rows = [(n, [2**30, n]) for n in range(6)]
    assert sorted_rows(
        top_k(vectors(spark, rows), vectors(spark, rows), 2)
    ) == sorted_rows(reference_top_k(rows, rows, 2))
    with pytest.raises(ValueError, match="64 bits"):
        top_k(vectors(spark, [(1, [2**40])]), vectors(spark, [(2, [2**40])]), 1)


def test_top_k_returns_no_rows_for_empty_input_or_self_match_only(spark):
    single_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert all(
        top_k(*inputs, 3).collect() == []
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )
    assert sorted_rows(top_k(single_df, single_df, 3, skip_own_id=False)) == [
        (1, 1, 1, 1)
    ]


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [[0.999, -0.001], [], [1.0, math.nan], [math.inf], [None, 1.0], None]
    df = spark.createDataFrame(
        list(enumerate(embeddings)), "vec_id long, embedding array<float>"
    )
    assert [
        row[0] for row in df.select(quantize(F.col("embedding"), 256)).collect()
    ] == [[255, -1], [], *[None] * 4]
    with pytest.raises(TypeError, match="quantize"):
        top_k(df, df, 1)
