"""Conversion of ``array<double>`` feature columns between Arrow batches and NumPy matrices."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import quoted


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow vectors to a matrix with one row per vector. The input must be non-empty and have no nulls."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )


def block_slices(num_rows: int, block_rows: int) -> Iterator[slice]:
    """Yield consecutive row slices so that a computation's temporary arrays fit in the CPU cache."""
    step = max(1, block_rows)
    return (
        slice(start, min(start + step, num_rows)) for start in range(0, num_rows, step)
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances on the last axis, summing in feature order for bitwise reproducibility."""
    total = np.zeros(np.broadcast_shapes(left.shape[:-1], right.shape[:-1]))
    for feature_idx in range(left.shape[-1]):
        difference = left[..., feature_idx] - right[..., feature_idx]
        total += np.square(difference, out=difference)
    return total


def score_vectors(score_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply a matrix-to-scores function to the ``features`` column in Arrow batches. Null vectors get null scores."""

    @F.arrow_udf("double")
    def score_batch(vectors: pa.Array) -> pa.Array:
        null_mask = np.asarray(vectors.is_null())
        scores = np.zeros(len(vectors))
        if not null_mask.all():
            scores[~null_mask] = score_fn(to_matrix(vectors.drop_null()))
        return pa.array(scores, mask=null_mask)

    return score_batch("features")


def map_vectors(transform_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply a matrix-to-matrix function to the ``features`` column in Arrow batches. Null vectors stay null."""

    @F.arrow_udf("array<double>")
    def map_batch(vectors: pa.Array) -> pa.Array:
        null_mask = np.asarray(vectors.is_null())
        if null_mask.all():
            return pa.nulls(len(vectors), pa.list_(pa.float64()))
        results = to_vectors(transform_fn(to_matrix(vectors.drop_null())).astype(float))
        return results.take(pa.array(np.cumsum(~null_mask) - 1, mask=null_mask))

    return map_batch("features")


def build_output_schema(
    df: DataFrame, passthrough_cols: Sequence[str], extra_fields: str
) -> str:
    """Build the DDL schema for a grouped function returning ``passthrough_cols`` from ``df`` plus ``extra_fields``."""
    dtypes = dict(df.dtypes)
    return ", ".join(
        [*(f"{quoted(name)} {dtypes[name]}" for name in passthrough_cols), extra_fields]
    )


def group_key(group: pa.Table, key_cols: Sequence[str]) -> tuple:
    return tuple(group[name][0].as_py() for name in key_cols)


def with_group_key(
    result: pa.Table, group: pa.Table, key_cols: Sequence[str]
) -> pa.Table:
    """Prepend the key columns of ``group`` to ``result``, repeating the key for each row."""
    columns = {name: pa.repeat(group[name][0], result.num_rows) for name in key_cols}
    return pa.table(columns | dict(zip(result.column_names, result.columns)))
