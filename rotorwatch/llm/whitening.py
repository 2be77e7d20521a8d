"""PCA whitening: project embeddings onto their top principal components, decorrelated and scaled to unit variance.

The first pass computes the mean and the second sums the outer products of the centered vectors, so a large common
offset causes no loss of precision. Tasks emit partial sums as one record per matrix row, and Spark aggregates them by
row. Only the final matrix, whose size depends only on the vector dimension, is collected to the driver. Its leading
eigenvectors are broadcast, so the projection is a single scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import is_finite, quoted
from rotorwatch.functions.vectors import to_matrix, to_vectors
from rotorwatch.llm.eigen import leading_eigenpairs
from rotorwatch.llm.rows import field, prefix_columns, restore_columns

# Limits the covariance matrix, and therefore the broadcast projection matrix, to 128 MiB.
MAX_WIDTH = 4096
# A component with less than this fraction of the largest variance is rounding noise and cannot be scaled to 1.
_RELATIVE_NOISE_FLOOR = 1e-11


@dataclass(frozen=True)
class Center:
    """The vector count and per-dimension ``sums`` used for mean centering. The sums are exact for integers."""

    rows: int
    sums: tuple[int | float, ...]
    fill: int | float

    def subtract_from(self, vectors: pa.Array) -> np.ndarray:
        """Return the centered vectors as a matrix, subtracting the mean's integer part first to preserve precision."""
        lengths = pc.list_value_length(vectors).to_numpy()
        values = pc.list_flatten(vectors).to_numpy()
        matrix = np.full((len(vectors), len(self.sums)), self.fill, values.dtype)
        matrix[np.arange(len(self.sums)) < lengths[:, None]] = values
        int_means = [round(total / self.rows) for total in self.sums]
        return (
            matrix
            - int_means
            - [
                (total - mean * self.rows) / self.rows
                for total, mean in zip(self.sums, int_means)
            ]
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted model: unit-norm ``components`` as rows, by descending ``variances``. ``trace`` is the total variance."""

    center: Center
    components: np.ndarray
    variances: np.ndarray
    trace: float
    vector_col: str

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.trace for variance in self.variances.tolist()]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add or replace the ``whitened`` column, which holds one value per component.

        It is null if the vector is null, has a null or non-finite element, or is longer than any seen during fitting.
        """
        center = self.center
        num_components = len(self.variances)
        projection = df.sparkSession.sparkContext.broadcast(
            self.components.T / np.sqrt(self.variances)
        )

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            is_valid = np.asarray(vectors.is_valid())
            values = center.subtract_from(vectors.drop_null()) @ projection.value
            offsets = np.append(0, num_components * np.cumsum(is_valid)).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(
                offsets, values.ravel(), mask=pa.array(~is_valid)
            )

        vector = _valid_vector_or_null(
            field(self.vector_col), _is_integer(df, self.vector_col)
        )
        return restore_columns(
            prefix_columns(df),
            whitened=project(F.when(F.size(vector) <= len(center.sums), vector)),
        )

    def identity_error(self, df: DataFrame) -> float:
        """Recompute the covariance of the whitened rows and return its maximum absolute deviation from the identity.

        On the training data this validates the fit; on other data it measures drift. Returns 1 for empty input.
        """
        _, covariance = _compute_moments(self.transform(df), "whitened", 0, MAX_WIDTH)
        return float(
            np.abs(
                (covariance if covariance.size else 0) - np.eye(len(self.variances))
            ).max(initial=0)
        )


def fit_whitening(
    df: DataFrame,
    num_components: int,
    vector_col: str = "embedding",
    fill: int | float = 0,
    max_width: int = MAX_WIDTH,
) -> Whitening:
    """Fit up to ``num_components`` components to all vectors of a materialized table, using the population covariance.

    Vectors that are null or have a null or non-finite element are skipped. Shorter vectors, including empty ones, are
    padded with ``fill``. Duplicate rows all count, so deduplicate first if they should not. Components with equal
    variance get an arbitrary orthogonal basis. Zero-variance components are dropped, so empty or constant input yields
    none. Other columns are ignored. Vectors longer than ``max_width`` raise an error, because the covariance matrix
    must fit in memory.
    """
    if num_components < 1:
        raise ValueError(
            f"Whitening needs at least one component, not {num_components}."
        )
    center, covariance = _compute_moments(df, vector_col, fill, max_width)
    variances, eigenvectors = leading_eigenpairs(covariance, num_components)
    above_noise = variances > _RELATIVE_NOISE_FLOOR * variances.max(initial=0)
    return Whitening(
        center,
        eigenvectors[above_noise],
        variances[above_noise],
        float(covariance.trace()),
        vector_col,
    )


def _is_integer(df: DataFrame, vector_col: str) -> bool:
    return df.select(quoted(vector_col)).dtypes[0][1].endswith("int>")


def _valid_vector_or_null(vector: Column, is_integer: bool) -> Column:
    all_finite = F.forall(vector, lambda value: is_finite(value.cast("double")))
    return F.when(
        all_finite, vector.cast("array<long>" if is_integer else "array<double>")
    )


def _compute_moments(
    df: DataFrame, vector_col: str, fill: int | float, max_width: int
) -> tuple[Center, np.ndarray]:
    is_integer = _is_integer(df, vector_col)
    vectors_df = df.select(
        _valid_vector_or_null(F.col(quoted(vector_col)), is_integer).alias("vector")
    )
    center = _compute_center(vectors_df, is_integer, fill, max_width)
    return center, (
        _compute_covariance(vectors_df, center) if center.sums else np.zeros((0, 0))
    )


def _compute_center(
    vectors_df: DataFrame, is_integer: bool, fill: int | float, max_width: int
) -> Center:
    # Prepend a dummy element to every vector to get the row count, including empty vectors.
    exploded_df = vectors_df.select(
        F.posexplode(F.array_prepend("vector", F.lit(0))).alias("axis", "value")
    )
    sum_expr = F.sum(F.col("value").cast("decimal(38, 0)" if is_integer else "double"))
    axis_stats = (
        exploded_df.groupBy(F.least("axis", F.lit(max_width + 1)))
        .agg(F.count("*"), sum_expr)
        .collect()
    )
    (_, num_rows, _), *axis_stats = sorted(axis_stats) or [(0, 0, 0)]
    if len(axis_stats) > max_width:
        raise ValueError(
            f"Some vectors have more than max_width = {max_width} entries."
        )
    sum_type = int if is_integer else float
    return Center(
        num_rows,
        tuple(
            sum_type(total) + fill * (num_rows - count)
            for _, count, total in axis_stats
        ),
        fill,
    )


def _compute_covariance(vectors_df: DataFrame, center: Center) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centered = (
            center.subtract_from(batch["vector"].drop_null()) for batch in batches
        )
        sums = sum(
            np.vstack([matrix.T @ matrix, matrix.sum(axis=0)]) for matrix in centered
        )
        if np.ndim(sums):
            yield pa.record_batch(
                {"axis": np.arange(len(sums)), "sums": to_vectors(sums)}
            )

    def merge_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(to_matrix(batch["sums"]).sum(axis=0) for batch in batches)
        yield pa.record_batch({"axis": [key[0].as_py()], "sums": [sums]})

    schema = "axis long, sums array<double>"
    totals = (
        vectors_df.mapInArrow(compute_partial_sums, schema)
        .groupBy("axis")
        .applyInArrow(merge_sums, schema)
        .toArrow()
        .sort_by("axis")
    )
    means = to_matrix(totals["sums"]) / center.rows
    # The last row is the residual mean caused by rounding error.
    return means[:-1] - np.outer(means[-1], means[-1])
