import random
import timeit

import pyarrow as pa
import pytest
from xxhash import xxh3_128_digest

from rotorwatch.llm import batches, substring_dedup
from rotorwatch.llm.queries import repeated_passage_removals
from rotorwatch.llm.queries_sql import REPEATED_PASSAGE_REMOVALS
from rotorwatch.llm.substring_dedup import remove_repeated_passages, window_hashes
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    prose,
    sorted_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, get_physical_plan


def reference_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return (ID, word count, removed count, remaining text) per document, comparing word sequences directly."""
    tokenized_docs = [(row[0], split_words(row[1])) for row in rows]
    min_doc_ids = {}
    for doc_id, words in tokenized_docs:
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            ngram = tuple(words[start : start + window])
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    results = []
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1 if doc_id is not None else 0)
        duplicate_starts = [
            start
            for start in starts
            if min_doc_ids[tuple(words[start : start + window])] < doc_id
        ]
        removed_indices = {
            start + n for start in duplicate_starts for n in range(window)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                " ".join(w for n, w in enumerate(words) if n not in removed_indices),
            )
        )
    return results


def collect_dedup_results(deduped_df) -> list[tuple]:
    rows = deduped_df.collect()
    return sorted_rows(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in rows
    )


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    words = prose(40, 1).encode().split()
    for lane, (base, rolling_hashes) in enumerate(
        zip(substring_dedup._BASES, window_hashes(words, 13).tolist())
    ):
        word_hashes = [
            int.from_bytes(xxh3_128_digest(word)[8 * lane :][:8], "little")
            for word in words
        ]
        expected = [
            sum(
                value * base**n
                for n, value in enumerate(word_hashes[start : start + 13])
            )
            for start in range(28)
        ]
        assert [value % 2**64 for value in rolling_hashes] == [
            value % 2**64 for value in expected
        ]


def test_corpus_matches_sql_reference(spark, corpus_dir):
    assert_matches_sql(
        repeated_passage_removals(spark, str(corpus_dir)),
        REPEATED_PASSAGE_REMOVALS,
        corpus_dir,
    )


def test_edge_case_rows_match_reference(spark):
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, make_edge_case_rows()), 13
    )
    assert collect_dedup_results(deduped_df) == sorted_rows(
        reference_dedup(make_edge_case_rows(), 13)
    )
    assert deduped_df.filter("text IS NULL").count() == 2


def test_per_slice_cost_is_roughly_independent_of_bucket_count():
    rng = random.Random(1)
    texts = [" ".join(map(str, rng.choices(range(10**5), k=600))) for _ in range(900)]
    docs = pa.record_batch({"id": range(1000), "text": texts + texts[:100]})

    def benchmark_dedup(n_buckets: int) -> tuple[float, int, list]:
        window_batches = list(
            substring_dedup._partition_windows(
                docs, 13, substring_dedup._fan_out(n_buckets)[0]
            )
        )
        seconds = min(
            timeit.repeat(
                lambda: list(substring_dedup._find_bucket_duplicates(window_batches)),
                number=1,
                repeat=7,
            )
        )
        duplicates = sorted(
            pair
            for windows in substring_dedup._find_bucket_duplicates(window_batches)
            for pair in zip(*windows)
        )
        return seconds, sum(map(len, window_batches)), duplicates

    (baseline_seconds, _, expected), (scaled_seconds, n_shuffle_rows, duplicates) = (
        benchmark_dedup(64),
        benchmark_dedup(10**7),
    )
    assert duplicates == expected and len(duplicates) == 100 * 588
    assert n_shuffle_rows < 9000 and scaled_seconds < 2 * baseline_seconds


@pytest.mark.parametrize("fan_out", [5, 8192])
def test_deduplicates_frequent_windows_across_slices_buckets_and_merges(
    spark, as_if_large, monkeypatch, fan_out
):
    monkeypatch.setattr(substring_dedup, "_FAN_OUT", fan_out)
    monkeypatch.setattr(batches, "SLICE_BYTES", 300)
    monkeypatch.setattr(substring_dedup, "_MERGE_WINDOWS", 20)
    rng = random.Random(2)
    rows = [
        (
            n * 8,
            " ".join(rng.choices("aaabcdef", k=rng.randrange(40))) + " x" * (n % 3 * 9),
        )
        for n in range(400)
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rng.sample(rows, 400)), 5, bucket_bytes=1000
    )
    assert collect_dedup_results(deduped_df) == sorted_rows(reference_dedup(rows, 5))


def test_merges_windows_into_maximal_ranges_and_preserves_other_whitespace(spark):
    rows = [
        (1, "a b c d . e f g"),
        (2, " own\tword\na b c d e f g  more\n\nhere e f g\n"),
        (3, "p q r p q r"),
    ]
    deduped_df = remove_repeated_passages(make_documents_df(spark, rows), 3)
    results = {
        row.doc_id: (row.text, list(map(tuple, row.removed)))
        for row in deduped_df.collect()
    }
    assert results == {
        1: (rows[0][1], []),
        2: (" own\tword\nmore\n\nhere", [(2, 9), (11, 14)]),
        3: (rows[2][1], []),
    }


def test_texts_hashes_and_duplicates_are_each_shuffled_once(spark, corpus_dir):
    plan = get_physical_plan(
        remove_repeated_passages(
            spark.read.parquet(str(corpus_dir / "documents.parquet"))
        )
    )
    assert plan.count(") Exchange") == 3 and "Broadcast" not in plan


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = make_documents_df(spark, [(1, "a b")])
    assert_conflicting_columns_preserved(
        remove_repeated_passages(
            with_conflicting_columns(docs, "removed", "N_WORDS", "address")
        )
    )
    assert remove_repeated_passages(docs.limit(0)).collect() == []
