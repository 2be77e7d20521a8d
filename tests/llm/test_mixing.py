import math
from collections import Counter, defaultdict
from itertools import cycle, pairwise

import pytest

from rotorwatch.functions.draws import uniform
from rotorwatch.llm.mixing import (
    MixOptions,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from rotorwatch.llm.queries import source_mix
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    read_stored_rows,
    sorted_rows,
    with_conflicting_columns,
    split_words,
)


def reference_targets(sizes: dict) -> dict:
    """Allocate target sizes by weight, capping each source at 3x its size and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while weights:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * size_per_weight, 3 * sizes[source]
            )
    return targets


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    ]
    assert sorted_rows(
        (row.doc_id, row.source, row.size) for row in plan
    ) == sorted_rows(doc_sizes)
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows, rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def test_each_source_is_within_one_document_of_target_size(spark, corpus_dir):
    plan = source_mix(spark, str(corpus_dir)).collect()
    assert_meets_targets(
        plan, read_stored_rows(corpus_dir, "documents", "doc_id", "text", "source")
    )
    assert all(row.taken == row.size * row.copies for row in plan)


def test_copy_counts_match_reference_systematic_sampling(spark):
    rows = [(n, "word " * (1 + n * n % 17), "abc"[n % 7 % 3]) for n in range(300)]
    docs = make_documents_df(spark, rows)
    offsets = dict(
        docs.select("source", uniform(42, "mix", "source")).distinct().collect()
    )
    sorted_docs = {
        source: sorted(
            (len(split_words(row[1])), row[0]) for row in rows if row[2] == source
        )
        for source in "abc"
    }
    sizes = {
        source: sum(size for size, _ in source_docs)
        for source, source_docs in sorted_docs.items()
    }
    expected = []
    for source, target in reference_targets(sizes).items():
        cumulative_copies = [
            math.floor(offsets[source] + n * target / sizes[source])
            for n in range(len(sorted_docs[source]) + 1)
        ]
        expected += [
            (doc_id, after - before)
            for (_, doc_id), (before, after) in zip(
                sorted_docs[source], pairwise(cumulative_copies)
            )
        ]
    assert sorted_rows(
        plan_mix(docs, assign_cyclic_weights(docs, [5, 2, 1])).select(
            "doc_id", "copies"
        )
    ) == sorted_rows(expected)


def test_handles_skew_cascading_caps_and_edge_cases_regardless_of_partitioning(
    spark, as_if_large
):
    rows = (
        make_edge_case_rows()
        + [(100 + n, "word " * (n % 50), "hot") for n in range(2000)]
        + [(9, None, "wordless")]
    )
    plans = []
    for docs in (
        make_documents_df(spark, rows),
        make_documents_df(spark, rows[::-1], partitions=7),
    ):
        plans.append(plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1))).collect())
    assert_meets_targets(plans[0], rows)
    assert sorted_rows(plans[0]) == sorted_rows(plans[1])


def test_mix_replicates_full_rows_according_to_plan(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "copy", "target"
    )
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    mixed_df = mix_sources(docs, weights)
    planned_copies = Counter()
    for row in plan_mix(docs, weights).collect():
        planned_copies[row.doc_id, row.source, row.size] += row.copies
    assert (
        Counter(
            (row.doc_id, row.source, len(split_words(row.text)))
            for row in mixed_df.collect()
        )
        == planned_copies
    )
    assert mixed_df.columns == docs.columns and planned_copies[5, "b", 39] == 6
    assert_conflicting_columns_preserved(mixed_df)


def test_respects_custom_weights_scale_and_seed(spark):
    docs = make_documents_df(
        spark,
        [(n, "two words", ["a", "b", "unlisted", "zero"][n % 4]) for n in range(400)],
    )
    weights = make_weights_df(spark, a=3.0, b=1.0, zero=0.0, absent=9.0)
    first, second = (
        mix_sources(docs, weights, MixOptions(scale=0.1, seed=seed)).collect()
        for seed in (1, 2)
    )
    assert (
        Counter(row.source for row in first)
        == Counter(row.source for row in second)
        == {"a": 30, "b": 10}
    )
    assert sorted_rows(first) != sorted_rows(second)


def test_upsampling_is_capped_at_max_repeats(spark):
    docs = make_documents_df(spark, [(1, "one", "a"), (2, "two", "b")])
    plan = plan_mix(
        docs, make_weights_df(spark, a=1.0, b=2.0), MixOptions(scale=10, max_repeats=2)
    )
    assert sorted_rows(plan.select("doc_id", "target", "copies")) == [
        (1, 2.0, 2),
        (2, 2.0, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1))).collect() == []
