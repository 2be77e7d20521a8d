"""Substring deduplication: remove passages that also appear in a document with a smaller id.

Every sliding window of words gets a Rabin-Karp hash. The hashes are shuffled into buckets, where the occurrence with
the smallest document id is treated as canonical. The duplicate hashes are joined back to the other documents, where the
matching windows are located again and merged into maximal intervals.

There are about as many windows as words, so they are shuffled as arrays, without positions, rather than one per row.
Each hash has two independent 64-bit lanes: one selects the shuffle key (``address``) and only the other is shuffled.
Each input slice is distributed over a bounded number of addresses to keep its arrays long. If the corpus needs more
buckets than that, a second shuffle subdivides each address. Hash collisions affect about one window in 1e13, or one in
1e10 at 100 TB.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rotorwatch.llm.batches import run_bounds, text_slices, iter_utf8
from rotorwatch.llm.rows import field, prefix_columns, restore_columns
from rotorwatch.parallel import shuffle_partition_count

# Any odd number works as a base, because it is invertible modulo 2 ** 64.
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_INVERSES = tuple(pow(base, -1, 1 << 64) for base in _BASES)
_HOME_PRIME = 2**31 - 1
_HOME_FACTOR = 1_583_458_089
_MERGE_WINDOWS = 1 << 21
_FAN_OUT = 8192
_IS_WORD_BYTE = np.array([not bytes([code]).isspace() for code in range(256)])

_PARCELS = "address int, hashes array<long>, ids array<long>"
_MARKED_PARCELS = f"{_PARCELS}, lost boolean"
_CUT = "struct<n_words: long, removed: array<struct<start: long, end: long>>, text: string>"
_ARROW_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_ARROW_CUT = pa.struct(
    {"n_words": pa.int64(), "removed": pa.list_(_ARROW_SPAN), "text": pa.string()}
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove duplicate passages from each row's text and add ``n_words``, ``n_removed`` and ``removed`` columns.

    A word is removed if it lies in a run of ``window`` words that also appears in a document with a smaller integer id.
    Windows are matched against the original input, and repeats within a document are ignored. ``removed`` lists the
    maximal word ranges ``[start, end)``; the remaining text keeps its whitespace. Each bucket holds the windows of
    about ``bucket_bytes`` of text.

    Null text stays null and, like empty text, has no words. Long texts are not truncated. Rows with a null id keep
    their text and do not affect other rows. Rows that share an id, including duplicate rows, are each compared with
    smaller ids only. Empty input produces empty output. The added columns overwrite existing ones with the same names.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}.")
    prefixed = prefix_columns(docs)
    doc_id = field(id_col).cast("long")
    text = field(text_col)
    tasks = shuffle_partition_count(docs.sparkSession)
    keyed = prefixed.filter(doc_id.isNotNull()).withColumns(
        {"id": doc_id, "address": _partition_for_id(doc_id, tasks).cast("int")}
    )
    duplicates = _find_duplicate_windows(
        keyed.select("id", text.alias("text")), window, bucket_bytes, tasks
    )
    joined = keyed.repartitionById(tasks, "address").join(
        duplicates.hint("merge"), ["address", "id"], "left"
    )
    joined = joined.unionByName(
        prefixed.filter(doc_id.isNull()), allowMissingColumns=True
    )
    return restore_columns(
        joined.withColumn("cut", _cut(text, F.col("hashes"), window)),
        **{text_col: F.coalesce("cut.text", text)},
        n_words="cut.n_words",
        n_removed=F.aggregate(
            "cut.removed",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ),
        removed="cut.removed",
    )


def window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """Compute the rolling hash of every window, returning one row for each of the two lanes.

    Each hash is ``sum(hash(word[i + j]) * base ** j)`` modulo 2 ** 64, computed from differences of prefix sums.
    """
    if len(words) < window:
        return np.empty((2, 0), np.int64)
    word_hashes = (
        np.frombuffer(b"".join(map(xxh3_128_digest, words)), "<u8").reshape(-1, 2).T
    )
    powers = np.repeat(
        np.array([*_BASES, *_INVERSES], np.uint64)[:, None], len(words), axis=1
    ).cumprod(axis=1)
    prefix_sums = np.zeros((2, len(words) + 1), np.uint64)
    np.cumsum(word_hashes * powers[:2], axis=1, out=prefix_sums[:, 1:])
    return (
        (prefix_sums[:, window:] - prefix_sums[:, :-window])
        * powers[2:, : len(words) - window + 1]
    ).view(np.int64)


class _Windows(NamedTuple):
    """Parallel arrays of window hashes and their document ids."""

    hashes: np.ndarray
    ids: np.ndarray

    @classmethod
    def taken_from(cls, parts: list["_Windows"]) -> "_Windows":
        """Concatenate ``parts`` and clear the list to free their memory."""
        combined = cls(*map(np.concatenate, zip(*parts)))
        parts.clear()
        return combined

    @classmethod
    def unpacked(cls, payloads: pa.RecordBatch) -> "_Windows":
        """Flatten a batch of payloads and decode their delta-encoded ids. The prefix sums may wrap around."""
        sizes = payloads["ids"].value_lengths().to_numpy()
        prefix_sums = payloads["ids"].flatten().to_numpy().cumsum()
        preceding_sums = np.append(0, prefix_sums)[np.cumsum(sizes) - sizes]
        return cls(
            payloads["hashes"].flatten().to_numpy(),
            prefix_sums - np.repeat(preceding_sums, sizes),
        )

    def take(self, selection: np.ndarray) -> "_Windows":
        return _Windows(self.hashes[selection], self.ids[selection])

    def contest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the canonical entries (one per hash, with the smallest id) and duplicates (larger ids)."""
        order = np.argsort(self.hashes)
        bounds = run_bounds(self.hashes[order])
        ids = self.ids[order]
        has_larger_id = ids > np.repeat(
            np.minimum.reduceat(ids, bounds[:-1]), np.diff(bounds)
        )
        is_canonical, is_duplicate = np.zeros((2, len(order)), bool)
        is_duplicate[order[has_larger_id]] = True
        order[has_larger_id] = len(order)
        is_canonical[np.minimum.reduceat(order, bounds[:-1])] = True
        return is_canonical, is_duplicate

    def parcels(self, addresses: np.ndarray, as_steps: bool) -> pa.RecordBatch:
        """Build one payload row per address. ``as_steps`` delta-encodes the ids for much better compression."""
        order = np.argsort(
            addresses.astype(np.min_scalar_type(addresses.max(initial=0))),
            kind="stable",
        )
        hashes, ids = self.take(order)
        bounds = run_bounds(addresses[order]).astype(np.int32)
        starts = bounds[:-1]
        if as_steps:
            first_ids, ids = ids[starts], np.diff(ids, prepend=0)
            ids[starts] = first_ids
        list_arrays = [
            pa.ListArray.from_arrays(bounds, values) for values in (hashes, ids)
        ]
        return pa.record_batch(
            [addresses[order[starts]].astype(np.int32), *list_arrays],
            ["address", "hashes", "ids"],
        )


def _partition_for_id(
    ids: Column | np.ndarray, num_partitions: int
) -> Column | np.ndarray:
    """Hash ids to partitions using overflow-free arithmetic that gives the same result in Spark and NumPy."""
    return (
        (ids % _HOME_PRIME + _HOME_PRIME) * _HOME_FACTOR % _HOME_PRIME % num_partitions
    )


def _find_duplicate_windows(
    docs: DataFrame, window: int, bucket_bytes: int, tasks: int
) -> DataFrame:
    """Return ``address, id, hashes`` listing each document's windows that also appear under a smaller id.

    Each row is placed in the partition that :func:`_partition_for_id` assigns to its document.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_addresses, buckets_per_address = _fan_out(
        tasks * math.ceil(text_bytes / bucket_bytes / tasks)
    )

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                yield from _partition_windows(batch[rows], window, num_addresses)

    def split_into_buckets(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for is_duplicate, windows in _unpack_payloads(batches):
            bucket = (windows.hashes >> 32) % buckets_per_address
            yield _build_flagged_payloads(
                windows, key[0].as_py() * buckets_per_address + bucket, is_duplicate
            )

    def emit_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for duplicates in _find_bucket_duplicates(batches):
            yield duplicates.parcels(
                _partition_for_id(duplicates.ids, tasks), as_steps=False
            )

    # A window's address depends on its slice, so sort to keep the row order deterministic across task retries.
    sorted_docs = docs.sortWithinPartitions("id", "text")
    payloads = sorted_docs.mapInArrow(emit_windows, _MARKED_PARCELS).repartitionById(
        tasks, "address"
    )
    if buckets_per_address > 1:
        payloads = (
            payloads.groupBy("address")
            .applyInArrow(split_into_buckets, _MARKED_PARCELS)
            .repartitionById(tasks, "address")
        )
    duplicate_payloads = (
        payloads.groupBy("address")
        .applyInArrow(emit_duplicates, _PARCELS)
        .repartitionById(tasks, "address")
    )
    exploded = duplicate_payloads.select(
        "address", F.inline(F.arrays_zip("ids", "hashes")).alias("id", "hash")
    )
    return exploded.groupBy("address", "id").agg(F.collect_set("hash").alias("hashes"))


def _fan_out(num_buckets: int) -> tuple[int, int]:
    """Return the number of addresses in the first shuffle and the number of buckets per address."""
    return min(num_buckets, _FAN_OUT), math.ceil(num_buckets / _FAN_OUT)


def _partition_windows(
    docs: pa.RecordBatch, window: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Route each distinct window to its bucket once. Duplicates found within this slice are routed by id instead."""
    doc_hashes = [
        window_hashes(text.split(), window) for text in iter_utf8(docs["text"])
    ]
    routing_hashes, hashes = np.concatenate(doc_hashes, axis=1)
    if not len(hashes):
        return
    windows = _Windows(
        hashes,
        np.repeat(docs["id"].to_numpy(), [lanes.shape[1] for lanes in doc_hashes]),
    )
    canonical_mask, duplicate_mask = windows.contest()
    for mask, addresses, is_duplicate in (
        (canonical_mask, routing_hashes % num_buckets, False),
        (duplicate_mask, _partition_for_id(windows.ids, num_buckets), True),
    ):
        yield _build_flagged_payloads(windows.take(mask), addresses[mask], is_duplicate)


def _build_flagged_payloads(
    windows: _Windows, addresses: np.ndarray, is_duplicate: bool
) -> pa.RecordBatch:
    payloads = windows.parcels(addresses, as_steps=True)
    return payloads.append_column("lost", pa.repeat(is_duplicate, payloads.num_rows))


def _unpack_payloads(
    payloads: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, _Windows]]:
    """Unpack payloads into bounded-size chunks of windows, flagging the chunks that hold known duplicates."""
    buffers = {False: [], True: []}
    for batch in payloads:
        for is_duplicate, buffer in buffers.items():
            if (
                filtered := batch.filter(pc.equal(batch["lost"], is_duplicate))
            ).num_rows:
                buffer.append(_Windows.unpacked(filtered))
            if sum(len(windows.ids) for windows in buffer) >= _MERGE_WINDOWS:
                yield is_duplicate, _Windows.taken_from(buffer)
    yield from (
        (is_duplicate, _Windows.taken_from(buffer))
        for is_duplicate, buffer in buffers.items()
        if buffer
    )


def _find_bucket_duplicates(bucket: Iterator[pa.RecordBatch]) -> Iterator[_Windows]:
    """Yield a bucket's duplicates incrementally, holding about one canonical entry per distinct window in memory."""
    canonical = []
    for is_duplicate, windows in _unpack_payloads(bucket):
        if not is_duplicate:
            canonical.append(windows)
            windows = _Windows.taken_from(canonical)
            canonical_mask, duplicate_mask = windows.contest()
            canonical = [windows.take(canonical_mask)]
            windows = windows.take(duplicate_mask)
        yield windows


def _cut(text: Column, duplicate_hashes: Column, window: int) -> Column:
    @F.arrow_udf(_CUT)
    def remove_passages(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_windows(doc, doc_hashes.values, window)
                for doc, doc_hashes in zip(iter_utf8(texts), hashes)
            ],
            _ARROW_CUT,
        )

    return remove_passages(text, duplicate_hashes)


def _remove_windows(
    text: bytes, duplicate_hashes: pa.Array | None, window: int
) -> tuple[int, list[tuple[int, int]], bytes | None]:
    """Return the word count, the removed word ranges and the remaining text (None if nothing was removed)."""
    words = text.split()
    hits = (
        []
        if duplicate_hashes is None
        else np.flatnonzero(
            np.isin(window_hashes(words, window)[1], duplicate_hashes.to_numpy())
        )
    )
    if not len(hits):
        return len(words), [], None
    has_gap = np.diff(hits) > window
    starts = hits[np.append(True, has_gap)]
    ends = hits[np.append(has_gap, True)] + window

    word_bounds = np.flatnonzero(
        np.diff(
            _IS_WORD_BYTE[np.frombuffer(text, np.uint8)], prepend=False, append=False
        )
    )
    offsets = np.append(word_bounds[::2], len(text))
    remaining = b"".join(
        text[start:end]
        for start, end in zip([0, *offsets[ends]], [*offsets[starts], len(text)])
    )
    return (
        len(words),
        list(zip(starts.tolist(), ends.tolist())),
        remaining.rstrip() if ends[-1] == len(words) else remaining,
    )
