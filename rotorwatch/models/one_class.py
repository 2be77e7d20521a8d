"""One-class SVMs with an RBF kernel (Schoelkopf et al., Neural Computation 2001), fitted in a few passes over the data.

The exact problem is at least quadratic in the row count. Here the kernel is approximated with a few hundred landmarks
(Williams and Seeger, "Using the Nystroem Method to Speed Up Kernel Machines", 2001), which gives a linear problem:

    minimise  |w|^2 / 2 - offset + sum(max(0, offset - w . z(row))) / (nu * rows)

The hinge loss is smoothed so that Newton's method applies. Each step aggregates over all rows in one Spark job. A
bounded pilot sample provides the initial landmarks and a warm start, which saves most of the steps. Kernel features
are many times larger than the table, so they are not cached: each step scans the table and computes them block by
block, skipping rows well inside the boundary. The Hessian is aggregated on the executors, so the data collected to the
driver does not grow with the number of tasks.

The kernel approximation residual is then computed for every row, and the landmark set is doubled using the rows with
the largest residuals. This repeats until all residuals are within tolerance or the new landmarks get negligible weight.
"""

import math
import operator
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.draws import uniform
from rotorwatch.functions.vectors import (
    block_slices,
    map_vectors,
    score_vectors,
    squared_distances,
    to_matrix,
)
from rotorwatch.models.newton import (
    NewtonSolver,
    Trial,
    band_products,
    hinge_sums,
    invert_lower_triangular,
)
from rotorwatch.models.passes import Merge, split_array, merge_scan
from rotorwatch.names import ONE_CLASS
from rotorwatch.sources import filesystem

NU_RANGE = (0.01, 0.49)
PILOT_ROWS = 8192
PILOT_LANDMARKS = 128
# A fit that exceeds these limits raises an error instead of returning a poor decision boundary.
MAX_LANDMARKS = 4096
MAX_PASSES = 200

# Tolerance for a row's kernel approximation residual.
_KERNEL_ERROR = 1e-6
# Stop adding landmarks once the latest ones account for less than this fraction of the squared weight norm.
_NEGLIGIBLE_WEIGHT = 0.01
_CANDIDATES = 4096
_QUANTILE_ACCURACY = 10_000
_BLOCK_ROWS = 256
_BLOCK_VALUES = 1 << 21
# Up to this many band rows in total are collected unaggregated, which is far less data than a Hessian per task.
_FETCHED_BAND_ROWS = 4096
# Casting a row's kernel features to float32 changes its violation by less than this fraction of the weight norm.
_ROUNDING = 1e-6


def contamination_to_nu(contamination: float) -> float:
    """Return the SVM's ``nu``: the expected outlier fraction, clipped to a range that gives a meaningful boundary."""
    return float(np.clip(contamination, *NU_RANGE))


def rbf_gamma(normal: DataFrame) -> DataFrame:
    """Return one row with ``normal_rows``, the ``pooled_variance`` of all feature values and the kernel's ``gamma``."""
    values_df = normal.select(F.posexplode("features").alias("axis", "value"))
    stats_df = values_df.selectExpr(
        "count_if(axis = 0) AS normal_rows",
        "max(axis) + 1 AS width",
        "var_pop(value) AS pooled_variance",
    )
    return stats_df.withColumn(
        "gamma", F.expr("if(pooled_variance = 0, 1, 1 / (width * pooled_variance))")
    ).drop("width")


@dataclass(frozen=True)
class OneClassSVM:
    """Scores a point as ``offset - sum(weights * exp(-gamma * squared distance to landmarks))``."""

    spark: SparkSession
    gamma: float
    landmarks: np.ndarray
    weights: np.ndarray
    offset: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``ocsvm_score``, which is positive outside the decision boundary; null if ``features`` is null."""
        kernel_sums = partial(_kernel_sums, self.gamma, self.landmarks, [self.weights])
        offset = self.offset
        return df.withColumn(
            ONE_CLASS.score_column,
            score_vectors(lambda points: offset - kernel_sums(points)[:, 0]),
        )

    def save(self, folder: str) -> None:
        model_df = self.spark.createDataFrame(
            pa.table({"features": list(self.landmarks), "weight": self.weights})
        )
        model_df.withColumns(
            {"gamma": F.lit(self.gamma), "offset": F.lit(self.offset)}
        ).coalesce(1).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "OneClassSVM":
        table = spark.read.parquet(filesystem.literal_path(folder)).toArrow()
        gamma = table["gamma"][0].as_py()
        offset = table["offset"][0].as_py()
        return cls(
            spark,
            gamma,
            to_matrix(table["features"]),
            np.asarray(table["weight"]),
            offset,
        )


def boundary_scores(models: Sequence[OneClassSVM]) -> Column:
    """Return an array column of each model's score for non-null ``features``, evaluating the kernel only once.

    The models must share their kernel and landmarks, as those from a single :func:`fit_one_class_svms` call do.
    """
    kernel_sums = partial(
        _kernel_sums,
        models[0].gamma,
        models[0].landmarks,
        [model.weights for model in models],
    )
    offsets = np.array([model.offset for model in models])
    return map_vectors(lambda points: offsets - kernel_sums(points))


def _kernel_sums(
    gamma: float,
    landmarks: np.ndarray,
    weights: Sequence[np.ndarray],
    points: np.ndarray,
) -> np.ndarray:
    """Return a column of kernel sums per weight vector. Avoids matmul, whose rounding depends on batch position."""
    landmarks = np.asfortranarray(landmarks)
    sums = np.empty((len(points), len(weights)))
    for block in block_slices(len(points), _BLOCK_ROWS):
        kernel = np.exp(-gamma * squared_distances(points[block, None], landmarks))
        sums[block] = np.column_stack([(kernel * w).sum(axis=1) for w in weights])
    return sums


def fit_one_class_svm(
    normal: DataFrame, contamination: float = 0.05, seed: int = 42, **limits: int
) -> OneClassSVM:
    """Fit a decision boundary on ``features`` that excludes a ``contamination_to_nu(contamination)`` row fraction."""
    return fit_one_class_svms(normal, [contamination], seed, **limits)[0]


def fit_one_class_svms(
    normal: DataFrame,
    contaminations: Sequence[float],
    seed: int = 42,
    max_landmarks: int = MAX_LANDMARKS,
    max_passes: int = MAX_PASSES,
) -> list[OneClassSVM]:
    """Fit one model per contamination value, sharing passes over the data.

    Raises ``RuntimeError`` if a model exceeds ``max_landmarks``, or ``max_passes`` for one landmark set. Solver memory
    is quadratic in the number of landmarks. Every pass reads ``normal``, so it should be a materialised table.
    """
    num_rows, _, gamma = rbf_gamma(normal).first()
    if not num_rows:
        raise ValueError("A one-class SVM needs at least one row to learn from.")
    if not 0 < gamma < math.inf:
        raise ValueError(
            "The feature values are too extreme for their variance to give a kernel width."
        )
    sample_df = normal.filter(
        uniform(seed, "pilot", "row_index") * num_rows < PILOT_ROWS
    ).select("row_index", "features")
    pilot_sample = to_matrix(sample_df.toArrow().sort_by("row_index")["features"])
    vectors = normal.select("features")
    basis = _Basis.around(pilot_sample[0], gamma).extended(
        pilot_sample, PILOT_LANDMARKS
    )
    expanded = basis.expand(pilot_sample)
    solvers = [
        NewtonSolver(expanded, contamination_to_nu(contamination))
        for contamination in contaminations
    ]
    _run_solvers(solvers, partial(_sum_over_pilot, expanded), max_passes)
    with _kernel_features(vectors, basis) as features:
        refined_basis = _refine_basis(features, max_landmarks)
    while refined_basis is not basis:
        num_existing, basis = len(basis.landmarks), refined_basis
        with _kernel_features(vectors, basis) as features:
            _solve(features, solvers, max_passes)
            squared_weights = np.square([solver.weights for solver in solvers])
            if (
                squared_weights[:, num_existing:].sum(axis=1)
                > _NEGLIGIBLE_WEIGHT * squared_weights.sum(axis=1)
            ).any():
                extended_basis = _refine_basis(features, max_landmarks)
                refined_basis = (
                    extended_basis
                    if len(extended_basis.landmarks) > len(basis.landmarks)
                    else basis
                )

    # Scaled by nu * num_rows, the weights correspond to support-vector weights in [0, 1]. With the unsmoothed hinge
    # loss, the optimal offset for given weights is the nu-quantile of the kernel sums.
    weights = [
        solver.nu * num_rows * (basis.whitening @ solver.weights) for solver in solvers
    ]
    models = [
        OneClassSVM(normal.sparkSession, gamma, basis.landmarks, w, offset=0.0)
        for w in weights
    ]
    quantile_exprs = [
        f"percentile_approx(-scores[{i}], {solver.nu}, {_QUANTILE_ACCURACY})"
        for i, solver in enumerate(solvers)
    ]
    offsets = (
        vectors.select(boundary_scores(models).alias("scores"))
        .selectExpr(*quantile_exprs)
        .first()
    )
    return [replace(model, offset=offset) for model, offset in zip(models, offsets)]


@dataclass(frozen=True)
class _Basis:
    """Nystroem feature map: maps points to vectors whose dot products approximate the kernel."""

    gamma: float
    landmarks: np.ndarray
    lower: np.ndarray
    whitening: np.ndarray

    @classmethod
    def around(cls, point: np.ndarray, gamma: float) -> "_Basis":
        return cls(gamma, point[None], np.ones((1, 1)), np.ones((1, 1)))

    def extended(self, points: np.ndarray, limit: int) -> "_Basis":
        """Extend the basis by pivoted Cholesky factorisation, greedily adding the point with the largest residual.

        Unlike random sampling, this covers small, distant clusters, which have large weights in the solution.
        """
        points = np.asfortranarray(points)
        num_existing = len(self.landmarks)
        factor = np.zeros((limit, len(points)))
        pivots = []
        factor[:num_existing] = self.expand(points).T
        residuals = 1 - np.square(factor[:num_existing]).sum(axis=0)
        while (
            num_existing + len(pivots) < limit
            and residuals.max(initial=0) > _KERNEL_ERROR
        ):
            pivot = int(residuals.argmax())
            rank = num_existing + len(pivots)
            kernel = np.exp(-self.gamma * squared_distances(points, points[pivot]))
            factor[rank] = (kernel - factor[:rank, pivot] @ factor[:rank]) / math.sqrt(
                residuals[pivot]
            )
            residuals -= np.square(factor[rank])
            pivots.append(pivot)
        lower = np.vstack(
            [
                np.pad(self.lower, ((0, 0), (0, len(pivots)))),
                factor[: num_existing + len(pivots), pivots].T,
            ]
        )
        return _Basis(
            self.gamma,
            np.vstack([self.landmarks, points[pivots]]),
            lower,
            invert_lower_triangular(lower).T,
        )

    def expand(self, points: np.ndarray) -> np.ndarray:
        return self.kernel(points) @ self.whitening

    def kernel(self, points: np.ndarray) -> np.ndarray:
        """Return the kernel matrix between ``points`` and the landmarks."""
        center, landmarks, squared_norms = self._centered
        points = points - center
        values = np.square(points).sum(axis=1)[:, None] + squared_norms
        values -= 2 * points @ landmarks.T
        np.maximum(values, 0, out=values)
        values *= -self.gamma
        return np.exp(values, out=values)

    @cached_property
    def _centered(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        center = np.median(self.landmarks, axis=0)
        return (
            center,
            self.landmarks - center,
            np.square(self.landmarks - center).sum(axis=1),
        )


@dataclass(frozen=True)
class _KernelFeatures:
    """Input vectors and the broadcast basis that tasks use to recompute their kernel features on every pass."""

    vectors: DataFrame
    basis: _Basis
    shared: Broadcast

    @property
    def tasks(self) -> int:
        return self.vectors.rdd.getNumPartitions()

    def merge(
        self,
        aggregate: Callable[..., list],
        merge: Merge,
        task_bytes: int,
        *extra_cols: Column,
    ) -> list:
        """Call ``aggregate`` with the basis and each partition's ``features`` and ``extra_cols`` blocks, then merge."""
        broadcast_basis = self.shared
        block_rows = _BLOCK_VALUES // len(self.basis.landmarks)

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> list:
            blocks = (
                batch[rows]
                for batch in batches
                for rows in block_slices(batch.num_rows, block_rows)
            )
            return aggregate(_Basis(*broadcast_basis.value), blocks)

        return merge_scan(
            self.vectors.select("features", *extra_cols),
            self.tasks,
            aggregate_partition,
            merge,
            task_bytes,
        )


@contextmanager
def _kernel_features(vectors: DataFrame, basis: _Basis) -> Iterator[_KernelFeatures]:
    broadcast_basis = vectors.sparkSession.sparkContext.broadcast(astuple(basis))
    try:
        yield _KernelFeatures(vectors, basis, broadcast_basis)
    finally:
        broadcast_basis.unpersist()


def _max_residual_per_bucket(*candidates: np.ndarray) -> np.ndarray:
    rows = np.vstack(candidates)
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 1]))]
    return rows[np.unique(rows[:, 0], return_index=True)[1]]


def _refine_basis(features: _KernelFeatures, max_landmarks: int) -> _Basis:
    """Double the landmarks, choosing among the highest-residual row from each of a fixed number of hash buckets."""
    basis = features.basis
    bucket = F.pmod(F.xxhash64("features"), F.lit(_CANDIDATES)).alias("bucket")
    empty = np.empty((0, 2 + basis.landmarks.shape[1]))

    def select_candidates(
        basis: _Basis, blocks: Iterator[pa.RecordBatch]
    ) -> list[np.ndarray]:
        candidates = empty
        for block in blocks:
            points = to_matrix(block["features"])
            chunks = (
                basis.expand(points[rows])
                for rows in block_slices(len(points), _BLOCK_ROWS)
            )
            residuals = 1 - np.concatenate(
                [np.square(chunk).sum(axis=1) for chunk in chunks]
            )
            candidates = _max_residual_per_bucket(
                candidates,
                np.column_stack([block["bucket"], residuals, points])[
                    residuals > _KERNEL_ERROR
                ],
            )
        return [candidates]

    (candidates,) = features.merge(
        select_candidates,
        _max_residual_per_bucket,
        8 * _CANDIDATES * empty.shape[1],
        bucket,
    )
    extended_basis = basis.extended(
        candidates[:, 2:], 2 * max(len(basis.landmarks), PILOT_LANDMARKS)
    )
    if len(extended_basis.landmarks) > max_landmarks:
        raise RuntimeError(
            f"The one-class boundary still depends on more than {max_landmarks} landmarks."
        )
    return extended_basis


def _solve(
    features: _KernelFeatures, solvers: Sequence[NewtonSolver], max_passes: int
) -> None:
    for solver in solvers:
        solver.restart(len(features.basis.landmarks))
    _run_solvers(solvers, lambda trials: _sum_over_rows(features, trials), max_passes)
    if not all(solver.done for solver in solvers):
        raise RuntimeError(
            f"The one-class boundary was still moving after {max_passes} passes."
        )


def _run_solvers(
    solvers: Sequence[NewtonSolver],
    evaluate: Callable[[list[Trial]], tuple],
    max_passes: int,
) -> None:
    for _ in range(max_passes):
        active_solvers = [solver for solver in solvers if not solver.done]
        if not active_solvers:
            return
        for solver, sums, hessian in zip(
            active_solvers, *evaluate([solver.trial for solver in active_solvers])
        ):
            solver.advance(sums, hessian)


def _sum_over_pilot(
    expanded: np.ndarray, trials: list[Trial]
) -> tuple[np.ndarray, np.ndarray]:
    sums, bands = hinge_sums(expanded, trials)
    return sums, band_products([bands])


def _sum_over_rows(
    features: _KernelFeatures, trials: list[Trial]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each trial's :func:`hinge_sums` and :func:`band_products` over all rows in one pass.

    Rows that are inside the boundary and clear of the band at both ends of every step only add to the row count.
    """
    max_buffered_rows = _FETCHED_BAND_ROWS // features.tasks
    endpoints = np.vstack([trial.along_step()[[0, -1]] for trial in trials])
    weights = features.basis.whitening @ endpoints[:, :-1].T
    widths = np.repeat([trial.width for trial in trials], 2)
    inlier_thresholds = (
        endpoints[:, -1] + widths + _ROUNDING * np.linalg.norm(endpoints, axis=1)
    )

    def compute_partial_sums(basis: _Basis, blocks: Iterator[pa.RecordBatch]) -> list:
        sums, band_buffer, hessians = 0, [], 0
        for block in blocks:
            points = to_matrix(block["features"])
            kernels = (
                basis.kernel(points[rows])
                for rows in block_slices(len(points), _BLOCK_ROWS)
            )
            active_rows = np.vstack(
                [
                    kernel[~(kernel @ weights > inlier_thresholds).all(axis=1)]
                    for kernel in kernels
                ]
            )
            block_sums, bands = hinge_sums(
                (active_rows @ basis.whitening).astype(np.float32), trials
            )
            block_sums[:, 0] = len(points)
            sums, band_buffer = sums + block_sums, [*band_buffer, bands]
            if (
                sum(len(band) for bands in band_buffer for band in bands)
                > max_buffered_rows
            ):
                hessians, band_buffer = hessians + band_products(band_buffer), []
        return [
            sums,
            band_buffer,
            *(split_array(hessians) if np.ndim(hessians) else []),
        ]

    sums, band_buffer, *chunks = features.merge(
        compute_partial_sums, operator.add, 8 * len(trials) * len(trials[0].point) ** 2
    )
    hessians = (
        np.concatenate(chunks).reshape(len(trials), len(trials[0].point), -1)
        if chunks
        else 0
    )
    return sums, hessians + (band_products(band_buffer) if band_buffer else 0)
