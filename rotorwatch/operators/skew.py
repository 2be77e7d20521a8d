"""Skew-aware joins and cogroups that salt hot keys to keep partitions balanced."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.draws import uniform
from rotorwatch.functions.numbers import quoted
from rotorwatch.parallel import task_count
from rotorwatch.workspace import (
    materialize_small,
    materialize_with_aggregates,
    measure_size,
)

BROADCAST_SETTING = "spark.rotorwatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# A salted join splits a key into buckets of at most 1/LOOKUP_SLICES of all rows, so at most this many keys are salted.
LOOKUP_SLICES = 4096
# A stream cannot be counted in advance, so every key gets this many salt buckets.
STREAM_SLICES = 32

_SIZE_SAMPLE_ROWS = 512
_KEY = "_key"
_SLICE = "_slice"
_SLICES = "_slices"


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the measured size of ``table`` is within the broadcast threshold."""
    return measure_size(table).bytes <= int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def skew_aware_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left or inner equi-join where ``rows`` may have heavily skewed join keys. ``rows`` may be a stream.

    ``table`` is measured first, so it should be cheap to read twice. If it is small, it is broadcast. Otherwise hot
    keys in ``rows`` are salted, and only their matching rows in ``table`` are replicated across the salt buckets.
    """
    keys = list(keys)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    if rows.isStreaming:
        rows, table = (
            side.withColumn(_SLICES, F.lit(STREAM_SLICES)) for side in (rows, table)
        )
    else:
        key_counts, total_rows = materialize_with_aggregates(
            rows.groupBy(*keys).count(), F.expr("coalesce(sum(count), 0)")
        )
        # Compare keys as structs for null-safe equality, since a null key can also be hot.
        key_struct = F.struct(*keys).alias(_KEY)
        hot_keys = F.broadcast(
            _hot_keys(key_counts, total_rows // LOOKUP_SLICES + 1).select(
                key_struct, _SLICES
            )
        )
        rows, table = (
            side.select("*", key_struct).join(hot_keys, _KEY, "left").drop(_KEY)
            for side in (rows, table)
        )
    return (
        _add_salt(rows)
        .join(_replicate_per_salt(table).hint("merge"), [*keys, _SLICE], how)
        .drop(_SLICE)
    )


def sliced_cogroup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    slice_rows: int,
    apply: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    largest_key: int | None = None,
) -> DataFrame:
    """Cogroup by ``keys``, calling ``apply`` with each slice of a key's ``rows`` and all of its rows in ``table``.

    Slices hold up to about ``slice_rows`` rows, and every row is passed exactly once. The caller must bound the size of
    ``table`` per key. A key may have any number of ``rows``, which the ``identity`` columns distinguish. Keys present
    on only one side are skipped. Key counts are estimated first, unless ``largest_key``, a known upper bound on the
    rows per key, fits in one slice.
    """
    keys = list(keys)
    if largest_key is None or largest_key > slice_rows:
        hot_keys = materialize_small(
            _hot_keys(estimate_key_counts(rows, keys, identity, slice_rows), slice_rows)
        )
        if measure_size(hot_keys).rows:
            rows, table = _add_salt(
                skew_aware_join(rows, hot_keys, keys)
            ), _replicate_per_salt(skew_aware_join(table, hot_keys, keys))
            keys.append(_SLICE)

    def apply_if_matched(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return (
            apply(left_group, right_group)
            if left_group.num_rows and right_group.num_rows
            else pa.table({})
        )

    num_partitions = task_count(rows.sparkSession)
    # Assign new attribute IDs: both sides may derive from one DataFrame, making their columns ambiguous in a cogroup.
    left, right = (
        side.toDF(*side.columns).repartition(num_partitions, *keys).groupBy(*keys)
        for side in (rows, table)
    )
    return left.cogroup(right).applyInArrow(apply_if_matched, schema)


def estimate_key_counts(
    rows: DataFrame, keys: Sequence[str], identity: Sequence[str], min_key_size: int
) -> DataFrame:
    """Estimate the row ``count`` per key from a sample.

    Estimates are within several percent for keys with at least ``min_key_size`` rows; much smaller keys may be missed.
    Sampling on the ``identity`` columns lets the filter be pushed down below the joins that compute the keys.
    """
    sample_fraction = min(1.0, _SIZE_SAMPLE_ROWS / min_key_size)
    sampled_df = rows.filter(uniform(0, "sizing", *identity) < sample_fraction)
    return sampled_df.groupBy(*keys).agg(
        F.ceil(F.count("*") / sample_fraction).alias("count")
    )


def _hot_keys(key_counts: DataFrame, slice_rows: int) -> DataFrame:
    row_count = F.col("count")
    return (
        key_counts.filter(row_count > slice_rows)
        .withColumn(_SLICES, F.ceil(row_count / slice_rows))
        .drop("count")
    )


def _salt_count() -> Column:
    return F.coalesce(_SLICES, F.lit(1)).cast("long")


def _add_salt(rows: DataFrame) -> DataFrame:
    """Assign each row a salt bucket. The partition ID spreads out duplicate rows and is stable across task retries."""
    row_hash = F.xxhash64(
        F.spark_partition_id(),
        *(quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype)
    )
    return rows.withColumn(_SLICE, F.pmod(row_hash, _salt_count())).drop(_SLICES)


def _replicate_per_salt(table: DataFrame) -> DataFrame:
    return table.withColumn(
        _SLICE, F.explode(F.sequence(F.lit(0), _salt_count() - 1))
    ).drop(_SLICES)
