"""Deterministically shuffle a corpus into shards of equal row count.

Rows are numbered in id order, and a keyed permutation maps each row number to its shuffled position. The permutation
is a Feistel network over the smallest perfect square covering all row numbers, with cycle walking to re-encrypt results
until they are in range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). No lookup table is needed:
the row count and seed are enough to compute a row's position, or the row in a given slot.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.llm.rows import let, prefix_with_row_key, restore_columns, hashable_row
from rotorwatch.operators.ordered import with_position

FEISTEL_ROUNDS = 8


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 42, id_col: str = "doc_id"
) -> DataFrame:
    """Add ``row_number`` in id order, ``shard`` and a contiguous ``slot`` within the shard, all zero-based.

    Shard sizes differ by at most one row, and the result does not depend on input order or partitioning. Null ids
    sort last, ties on id are broken by content, and each duplicate row gets its own slot. Other values, including null
    or long ones, pass through unchanged. Empty input gives empty output. The added columns replace existing columns
    of the same name.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    # Identical rows are interchangeable, so breaking ties by input partition reduces skew without changing the result.
    keyed = prefix_with_row_key(docs, id_col, hashable_row(docs)).withColumn(
        "origin", F.spark_partition_id()
    )
    numbered = with_position(keyed, ["key", "origin"], "row_number")
    permuted = numbered.withColumn(
        "place", permute(F.col("row_number"), numbered.count(), seed)
    )
    pos = F.col("place")
    return restore_columns(
        permuted,
        "row_number",
        shard=(pos % num_shards).cast("int"),
        slot=_integer_divide(pos, num_shards),
    )


def row_number_at(
    shard: Column, slot: Column, num_rows: int, num_shards: int, seed: int = 42
) -> Column:
    """Return the ``row_number`` that :func:`assign_shards` maps to a shard and slot, given ``num_rows`` total rows."""
    return unpermute(slot.cast("long") * num_shards + shard, num_rows, seed)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``. Reading files in name order gives slot order."""
    sort_cols = ["shard", "slot"]
    sharded.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy("shard").parquet(path)


def permute(index: Column, size: int, seed: int) -> Column:
    """Apply a pseudo-random permutation of the integers 0 to ``size - 1``."""
    radix = _ceil_sqrt(size)

    def encrypt_round(value: Column, round_no: Column) -> Column:
        left = _integer_divide(value, radix)
        right = value % radix
        return right * radix + (left + _round_key(seed, round_no, right, radix)) % radix

    return _cycle_walk(
        index, size, F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), encrypt_round
    )


def unpermute(position: Column, size: int, seed: int) -> Column:
    """Apply the inverse of :func:`permute`."""
    radix = _ceil_sqrt(size)

    def decrypt_round(value: Column, round_no: Column) -> Column:
        right = _integer_divide(value, radix)
        mixed = value % radix
        return (
            mixed + radix - _round_key(seed, round_no, right, radix)
        ) % radix * radix + right

    return _cycle_walk(
        position, size, F.sequence(F.lit(FEISTEL_ROUNDS), F.lit(1)), decrypt_round
    )


def _cycle_walk(
    start: Column,
    size: int,
    rounds: Column,
    round_fn: Callable[[Column, Column], Column],
) -> Column:
    def apply_rounds(value: Column) -> Column:
        return F.aggregate(rounds, value, round_fn)

    def walk(initial: Column) -> Column:
        # A cycle walk visits each out-of-range value at most once. Only about 2 / sqrt(size) of the rows need one.
        steps = F.array_repeat(initial, _ceil_sqrt(size) ** 2 - size)
        result = F.aggregate(
            steps,
            initial,
            lambda acc, _: F.when(acc < size, acc).otherwise(apply_rounds(acc)),
        )
        return F.when(initial < size, initial).otherwise(result)

    return let(apply_rounds(start.cast("long")), walk)


def _ceil_sqrt(size: int) -> int:
    return math.isqrt(max(size - 1, 0)) + 1


def _round_key(seed: int, round_no: Column, half: Column, radix: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed).cast("long"), round_no, half), F.lit(radix))


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
