import random
import string

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rotorwatch.llm import components, simhash
from rotorwatch.llm.components import find_component_roots
from rotorwatch.llm.queries import simhash_components
from rotorwatch.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
    find_near_pairs,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    sorted_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import settings


def reference_fingerprint(text: str | None) -> int:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def reference_near_duplicate_components(
    fingerprints: set[int], max_distance: int = 3
) -> dict:
    nodes = list(fingerprints)
    unsigned = np.array([node % 2**64 for node in nodes], np.uint64)
    neighbours = (
        np.flatnonzero(np.bitwise_count(unsigned ^ fingerprint) <= max_distance)
        for fingerprint in unsigned
    )
    return reference_connected_components(
        nodes,
        [
            (node, nodes[index])
            for node, indices in zip(nodes, neighbours)
            for index in indices
        ],
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    roots = reference_near_duplicate_components(
        {fingerprint for _, fingerprint in doc_fingerprints}
    )
    component_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        component_ids.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, f"{fingerprint:016x}", component_ids.get(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def make_fingerprint_cluster(
    rng: random.Random, count: int, n_variable_bits: int, max_flips: int
) -> set[int]:
    """Simulate near-duplicates by generating signed fingerprints within `max_flips` bits of a random centre."""
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), n_variable_bits)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, max_flips)))
        for _ in range(count)
    )
    return {(centre ^ mask) - 2**63 for mask in flip_masks}


def test_corpus_matches_brute_force_reference(spark, data_root):
    corpus_dir = data_root / "sf0.1"
    groups = simhash_components(spark, str(corpus_dir)).collect()
    assert sorted_rows(groups) == sorted_rows(
        reference_groups(read_stored_rows(corpus_dir, "documents", "doc_id", "text"))
    )
    assert len({row.component_id for row in groups}) < len(
        {row.fingerprint for row in groups}
    )


def test_edge_case_rows_match_brute_force_reference(spark, as_if_large):
    rows = [
        *make_edge_case_rows(),
        (20, "ALONE"),
        (21, "two words"),
        (22, "Ä"),
        (23, "ä"),
        (None, prose(9, "no id")),
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(
            make_documents_df(spark, rows), "fingerprint", "component_id", "root"
        )
    )
    actual = [
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in groups_df.collect()
    ]
    assert sorted_rows(actual) == sorted_rows(reference_groups(rows))


def test_pivot_filter_prunes_most_distant_pairs_without_false_negatives(monkeypatch):
    rng = random.Random(1)
    fingerprints = np.array(
        sorted(
            set().union(*(make_fingerprint_cluster(rng, 4, 64, 3) for _ in range(100)))
        )
    ).view(np.uint64)
    expected_pairs = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3, 1)
    )
    pivots = np.random.default_rng(1).integers(2**64, size=32, dtype=np.uint64)
    comparison_counts = []
    original_bitwise_count = np.bitwise_count
    monkeypatch.setattr(
        np,
        "bitwise_count",
        lambda bits: comparison_counts.append(bits.size)
        or original_bitwise_count(bits),
    )
    actual_pairs = np.concatenate(
        [
            np.column_stack(pairs)
            for pairs in find_near_pairs(
                np.zeros(len(fingerprints)), fingerprints, pivots, 3
            )
        ]
    )
    assert sorted(np.sort(actual_pairs).tolist()) == expected_pairs.tolist()
    assert sum(comparison_counts[1:]) < 2 * len(expected_pairs)


@pytest.mark.parametrize(("distance", "bucket_rows"), [(3, 64), (1, 16), (0, 16)])
def test_splits_dense_cluster_into_bounded_buckets_and_preserves_connectivity(
    spark, distance, bucket_rows
):
    rng = random.Random(distance)
    fingerprints = make_fingerprint_cluster(rng, 500, 40, 5).union(
        *(make_fingerprint_cluster(rng, 3, 64, 4) for _ in range(100))
    )
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    options = SimHash(max_distance=distance, bucket_rows=bucket_rows)
    actual = dict(
        find_component_roots(
            find_near_duplicate_edges(fingerprints_df, options)
        ).collect()
    )
    assert actual == {
        node: root
        for node, root in reference_near_duplicate_components(
            fingerprints, distance
        ).items()
        if node != root
    }
    bucket_sizes_df = (
        simhash._assign_bounded_buckets(fingerprints_df, options)
        .groupBy("bucket")
        .count()
    )
    assert bucket_sizes_df.groupBy().max("count").first()[0] <= bucket_rows


def test_finds_components_of_long_chains_and_large_star_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 16)
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(range(299), range(1, 300)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (-1, -1),
    ]
    edges += [(9999, leaf) for leaf in range(2000, 2400)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = find_component_roots(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted_rows(actual) == sorted_rows(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_keeps_exactly_one_full_row_per_near_duplicate_group(spark):
    text, other_text = prose(3000, 1), prose(50, 2)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (None, text),
        (None, other_text),
        (None, other_text),
        (8, None),
        (7, " "),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "fingerprint")
    deduped_df = drop_near_duplicates(docs)
    assert sorted_rows(deduped_df.select("doc_id", "text")) == sorted_rows(
        [(3, text), (None, other_text), (7, " ")]
    )
    assert deduped_df.columns == docs.columns
    assert_conflicting_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
