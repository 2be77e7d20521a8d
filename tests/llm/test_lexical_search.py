import math
import random
import re
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rotorwatch.llm import lexical_search
from rotorwatch.llm.intervals import PostingLists
from rotorwatch.llm.lexical_search import LexicalIndex, build_index
from rotorwatch.llm.queries import best_matching_documents
from rotorwatch.llm.queries_sql import BEST_MATCHING_DOCUMENTS
from tests import support
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    sorted_rows,
    with_conflicting_columns,
)


def queries(spark, rows, id_type: str = "long"):
    return spark.createDataFrame(rows, f"query_id {id_type}, text string")


def reference_term_counts(text: str | None) -> Counter:
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_search(docs: list[tuple], query_rows: list[tuple], k: int) -> list[tuple]:
    doc_term_counts = [
        (doc_id, counts)
        for doc_id, text, *_ in docs
        if doc_id is not None and (counts := reference_term_counts(text))
    ]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    num_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    terms_by_query, results = defaultdict(set), []
    for query_id, text in query_rows:
        terms_by_query[query_id] |= (
            reference_term_counts(text).keys() if query_id is not None else set()
        )

    def bm25_score(query_terms: set, counts: Counter) -> int:
        length_norm = 25 + 75 * counts.total() * num_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 12 * length_norm))
            for term in query_terms & counts.keys()
        )

    for query_id, query_terms in terms_by_query.items():
        top_k = sorted(
            (-bm25_score(query_terms, counts), doc_id)
            for doc_id, counts in doc_term_counts
        )[:k]
        results += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return results


def make_posting_lists(impacts: np.ndarray) -> PostingLists:
    """Build posting lists from a term-document matrix of impact scores."""
    term_indices, doc_indices = np.nonzero(impacts)
    return PostingLists(
        np.bincount(term_indices, minlength=len(impacts)),
        doc_indices,
        impacts[term_indices, doc_indices],
        impacts.shape[1],
    )


def test_benchmark_search_matches_exhaustive_scoring(spark, corpus_dir):
    result_df = best_matching_documents(spark, str(corpus_dir))
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    support.assert_matches_sql(result_df, BEST_MATCHING_DOCUMENTS, corpus_dir)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(0, 10**6), st.integers(1, 400), st.integers(1, 12), st.integers(1, 8)
)
def test_interval_search_matches_full_sort(seed, num_docs, k, min_score):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, 4, size=(6, num_docs)) * (
        rng.random((6, num_docs)) < rng.random((6, 1))
    )
    impacts[0, 0] = 1
    query_terms = rng.permutation(6)[: rng.integers(1, 7)]
    total_scores = impacts[query_terms].sum(axis=0)
    expected = [
        index
        for index in np.argsort(-total_scores, kind="stable")[:k]
        if total_scores[index] >= min_score
    ]
    doc_indices, scores = make_posting_lists(impacts).best_documents(
        query_terms, k, min_score
    )
    assert list(doc_indices) == expected and list(scores) == list(
        total_scores[expected]
    )


@pytest.mark.parametrize("copies", [False, True])
def test_prunes_most_documents_even_when_all_scores_tie(copies):
    impacts = (
        np.ones((3, 100_000), int)
        if copies
        else np.random.default_rng(0).zipf(2.5, (3, 100_000)).clip(0, 10**6)
    )
    postings = make_posting_lists(impacts)
    postings._intervals = intervals_spy = Mock(wraps=postings._intervals)
    doc_indices, _ = postings.best_documents(np.arange(3), 10, 1)
    assert list(doc_indices) == list(
        np.argsort(-impacts.sum(axis=0), kind="stable")[:10]
    )
    assert (
        sum(len(call.args[0]) for call in intervals_spy.call_args_list) < 2000
        and intervals_spy.call_count < 60
    )


@pytest.mark.parametrize("k", [3, 200])
def test_search_matches_reference_across_segments_and_blocks_with_duplicate_texts(
    spark, as_if_large, monkeypatch, k
):
    monkeypatch.setattr(lexical_search, "_FIRST_SHARE", 0.4)
    rng = random.Random(k)
    vocabulary = prose(40, "vocabulary").split()

    def random_text() -> str:
        return " ".join(
            ["always", *rng.choices(vocabulary, range(1, 41), k=rng.randint(1, 15))]
        )

    duplicate_text = random_text()
    docs = [
        (doc_id, random_text() if doc_id % 3 else duplicate_text)
        for doc_id in range(450)
    ]
    query_rows = [(f"query {number}", random_text()) for number in range(12)] + [
        ("copy", duplicate_text)
    ]
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        index = build_index(make_documents_df(spark, docs), segment_bytes=2000)
    assert index.segments.select("segment").distinct().count() > 6
    result_df = index.search(queries(spark, query_rows, "string"), k, block_terms=40)
    assert sorted_rows(result_df) == sorted_rows(reference_search(docs, query_rows, k))


def test_saved_index_handles_edge_case_documents_and_queries(spark, tmp_path):
    docs = [
        *make_edge_case_rows(),
        (8, "?!", "a"),
        (9, "ÄÖ snake_case X1-y2 ALONE", "a"),
    ]
    query_rows = [(doc_id, text) for doc_id, text, _ in docs] + [
        (10, "äö"),
        (11, "CASE, x1"),
        (12, "unknown"),
    ]
    conflicting_names = "term", "query", "score", "rank", "segment", "floor"
    built_index = build_index(
        with_conflicting_columns(make_documents_df(spark, docs), *conflicting_names)
    )
    built_index.segments.write.parquet(str(tmp_path / "index"))
    loaded_index = LexicalIndex(spark.read.parquet(str(tmp_path / "index")))
    result_df = loaded_index.search(
        with_conflicting_columns(queries(spark, query_rows), *conflicting_names), 3
    )
    assert sorted_rows(result_df) == sorted_rows(reference_search(docs, query_rows, 3))


@pytest.mark.parametrize(("docs", "asked"), [([], [(1, "word")]), ([(1, "word")], [])])
def test_returns_no_rows_when_documents_or_queries_are_empty(spark, docs, asked):
    assert (
        build_index(make_documents_df(spark, docs))
        .search(queries(spark, asked), 5)
        .collect()
        == []
    )
