"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and pivot distance tables.

Each table row holds one fingerprint's Hamming distances to a set of reference fingerprints (pivots). By the triangle
inequality, the largest coordinate difference between two rows is a lower bound on the distance between their
fingerprints. Pairs are pruned with this bound, and exact distances are computed only for the remaining candidates.

A single table for the whole corpus would still leave a constant fraction of all pairs to check. Fingerprints are
therefore assigned to bounded-size buckets such that every near-duplicate pair shares at least one bucket, and each task
searches only the tables of its own buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rotorwatch.functions.draws import make_rng
from rotorwatch.llm.batches import iter_utf8, rebatch_by_key
from rotorwatch.llm.components import LINKS, UnionFind, find_component_roots
from rotorwatch.llm.rows import (
    field,
    let,
    prefix_with_row_key,
    salted_join,
    restore_columns,
)
from rotorwatch.workspace import materialize

_VOTES_PER_BATCH = (1 << 16) - 1
_TABLE_ROWS = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Options for SimHash near-duplicate detection.

    Two texts are near-duplicates if the fingerprints of their ``shingle_words``-grams differ in at most
    ``max_distance`` bits. ``pivots`` and ``bucket_rows`` affect performance only, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    pivots: int = 32
    bucket_rows: int = 2048
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self):
        if min(self.shingle_words, self.pivots) < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "SimHash needs a word per shingle, a pivot, and a distance from 0 to 63."
            )
        if self.bucket_rows < 2**self.max_distance:
            raise ValueError(
                "A bucket must have room for 2 ** max_distance fingerprints, which may all be near."
            )


def find_near_duplicate_groups(
    docs: DataFrame, options: SimHash = SimHash()
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (a signed long) and ``component_id`` (the smallest id in its group).

    Groups are connected components of near-duplicate pairs, and no pair is missed. Null and blank texts have
    fingerprint 0 and are matched like any other; long texts are not truncated. Rows with null or duplicate ids are
    grouped by their own text, and a group with only null ids has a null ``component_id``. Duplicate rows are preserved.
    Other columns are ignored, and empty input produces empty output.
    """
    members = _members(docs, options)
    component_ids = members.groupBy("root").agg(F.min("key.id").alias("component_id"))
    labeled = salted_join(members, component_ids, "root")
    return labeled.select(
        F.col("key.id").alias(options.id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, options: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one unchanged row per :func:`find_near_duplicate_groups` group, choosing the smallest id."""
    canonical_keys = (
        _members(docs, options)
        .groupBy("root")
        .agg(F.min("key").alias("key"))
        .select("key")
    )
    keyed = prefix_with_row_key(docs, options.id_col, field(options.text_col))
    return restore_columns(
        keyed.dropDuplicates(["key"]).join(canonical_keys.hint("merge"), "key")
    )


def fingerprint(text: Column, options: SimHash = SimHash()) -> Column:
    """Compute the SimHash fingerprint: the bits set in more than half of the XXH64 hashes of a text's shingles.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fingerprint(doc, options.shingle_words, options.seed)
                for doc in iter_utf8(texts)
            ],
            pa.int64(),
        )

    return compute_fingerprints(text)


def find_near_duplicate_edges(
    fingerprints: DataFrame, options: SimHash = SimHash()
) -> DataFrame:
    """Return edges between ``fingerprint`` values with the same connected components as the near-duplicate graph."""
    pivots = make_rng(options.seed, "pivots").integers(
        1 << 64, size=options.pivots, dtype=np.uint64
    )

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", _TABLE_ROWS):
            values = batch["fingerprint"].to_numpy()
            union_find = UnionFind(values)
            for pairs in find_near_pairs(
                batch["bucket"].to_numpy(),
                values.view(np.uint64),
                pivots,
                options.max_distance,
            ):
                union_find.link(*pairs)
            yield union_find.stars()

    bucketed = _assign_bounded_buckets(fingerprints, options)
    return (
        bucketed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(search_buckets, LINKS)
    )


def find_near_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, pivots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, the indices of all pairs that share a bucket and are within ``max_distance`` bits.

    Each bucket is sorted by distance to the first pivot, so the scan for a row stops once the difference in that
    coordinate exceeds ``max_distance``.
    """
    table = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort((table[:, 0], buckets))
    buckets = buckets[order]
    fingerprints = fingerprints[order]
    table = table[order]
    rows = np.arange(len(order))
    for offset in count(1):
        rows = rows[rows + offset < len(order)]
        rows = rows[buckets[rows + offset] == buckets[rows]]
        rows = rows[table[rows + offset, 0] - table[rows, 0] <= max_distance]
        if not len(rows):
            return
        candidates = rows[
            np.abs(table[rows + offset] - table[rows]).max(axis=1) <= max_distance
        ]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        verified = candidates[distances <= max_distance]
        yield order[verified], order[verified + offset]


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def _members(docs: DataFrame, options: SimHash) -> DataFrame:
    """Return ``key, fingerprint, root`` for every row. Exact duplicates share a fingerprint and thus a graph node."""
    text = field(options.text_col)
    keyed = prefix_with_row_key(docs, options.id_col, text)
    hashed = materialize(
        keyed.select("key", fingerprint(text, options).alias("fingerprint"))
    )
    roots = find_component_roots(find_near_duplicate_edges(hashed, options)).toDF(
        "fingerprint", "root"
    )
    return materialize(
        salted_join(hashed, roots, "fingerprint").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )


def _assign_bounded_buckets(fingerprints: DataFrame, options: SimHash) -> DataFrame:
    """Return ``bucket, fingerprint`` rows where each near pair shares a bucket and no bucket exceeds ``bucket_rows``.

    By the pigeonhole principle, a near pair agrees on at least one of ``max_distance + 1`` disjoint bit masks.
    Oversized buckets are split again in the same way, using the bits that still vary within them.
    """
    num_masks = options.max_distance + 1
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    (initial_masks,) = (
        distinct.sparkSession.range(-1, 0, numPartitions=1)
        .select(_split_bit_masks(F.col("id"), num_masks))
        .first()
    )
    entries = _split_buckets(
        distinct.withColumns({"bucket": F.lit(0), "masks": F.lit(initial_masks)})
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    bounded_dfs = []
    while True:
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("rows"), varying_bits.alias("varying")
        )
        oversized = materialize(
            bucket_stats.filter(F.col("rows") > options.bucket_rows)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, bounded_dfs, entries)
        masks = oversized.select(
            "bucket", _split_bit_masks(F.col("varying"), num_masks).alias("masks")
        )
        with_masks = materialize(salted_join(entries, masks, "bucket"))
        bounded_dfs.append(with_masks.filter("masks IS NULL").drop("masks"))
        entries = _split_buckets(with_masks)


def _split_bit_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_masks`` disjoint masks."""
    single_bit_masks = F.expr(
        "transform(sequence(0, 63), position -> shiftleft(1L, position))"
    )

    def build_mask(bit_values: Column, mask_index: int) -> Column:
        mask_bits = F.filter(bit_values, lambda _, i: i % num_masks == mask_index)
        return F.aggregate(
            mask_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    set_bits = F.filter(single_bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)
    return let(
        set_bits,
        lambda bit_values: F.array(
            *(build_mask(bit_values, i) for i in range(num_masks))
        ),
    )


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Replicate each entry with non-null ``masks`` into one sub-bucket per mask."""
    exploded = entries.select(
        "bucket", "fingerprint", F.posexplode("masks").alias("part", "mask")
    )
    bucket = F.xxhash64(
        "bucket", "part", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return exploded.select(bucket.alias("bucket"), "fingerprint")
