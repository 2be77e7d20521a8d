"""Exact top-k inner-product search using histogram selection.

The score matrix is split into tiles, each the matrix product of a query block and a candidate block. The full matrix is
never stored. Instead, each tile builds a score histogram per query, Spark sums the histograms, and the next pass
refines only the bin containing the k-th score. Once that bin narrows to a single value, a final pass emits the
candidates that meet this threshold.

Vectors have integer components, so scores are identical across passes and machines.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import is_finite, quoted
from rotorwatch.operators.ordered import top_n_per_group
from rotorwatch.parallel import task_count
from rotorwatch.workspace import materialize, materialize_with_aggregates, measure_size

_SCORES_PER_BATCH = 1 << 20
_MAX_EXACT_DOUBLE_INT = 1 << 53


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector or any component is null or not finite."""
    is_valid = F.forall(vector, lambda value: is_finite(value))
    return F.when(
        is_valid,
        F.transform(vector, lambda value: F.floor(value.cast("double") * scale)),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    block_bytes: int = 16 << 20,
    bits_per_pass: int = 10,
) -> DataFrame:
    """Return ``query_id, rank, <id_col>, score`` for up to ``k`` candidates per query, by highest inner product.

    Both inputs need integer ids and integer vectors; see :func:`quantize`. Ranks start at 1 and ties go to the smaller
    id. A task holds at most about ``block_bytes`` of each input, and each histogram has ``2 ** bits_per_pass`` bins.

    Rows with a null id, vector or component are excluded. Shorter vectors, including empty ones, are zero-padded.
    Duplicate candidates are ranked separately. Identical queries are deduplicated, while different vectors with the
    same id each get their own results. Other columns are ignored, and the output is empty if either input is empty.
    Raises ``ValueError`` if scores could exceed 2 ** 62.
    """
    if min(k, block_bytes, bits_per_pass) < 1:
        raise ValueError("k, block_bytes and bits_per_pass must be positive.")
    query_vectors, query_norm = _materialize_vectors(
        _select_valid_vectors(queries, id_col, vector_col).distinct()
    )
    candidate_vectors, candidate_norm = _materialize_vectors(
        _select_valid_vectors(candidates, id_col, vector_col)
    )
    score_bound = math.ceil((query_norm or 0) * (candidate_norm or 0) * (1 + 1e-9)) + 1
    if score_bound >= 1 << 62:
        raise ValueError(
            "Inner products of these vectors may not fit 64 bits; quantize them with a smaller scale."
        )
    query_blocks, candidate_blocks = (
        measure_size(df).bytes // block_bytes + 1
        for df in (query_vectors, candidate_vectors)
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    grid = _TileGrid(
        query_blocks,
        max(candidate_blocks, parallelism // query_blocks),
        score_bound,
        skip_own_id,
    )

    # Invariant: the k-th score is the ``wanted``-th highest score in [low, low + 2 ** range_bits).
    searches = query_vectors.withColumns(
        {"low": F.lit(-score_bound).cast("long"), "wanted": F.lit(k).cast("long")}
    )
    range_bits = (2 * score_bound).bit_length()
    while range_bits:
        bin_bits = max(range_bits - bits_per_pass, 0)
        counts = grid.apply(
            searches,
            candidate_vectors,
            _make_histogram_reducer(range_bits, bin_bits),
            "serial long, bin long, count long",
        )
        searches = materialize(_narrow_searches(searches, counts, bin_bits))
        range_bits = bin_bits

    hits = grid.apply(
        searches,
        candidate_vectors,
        _select_hits,
        "serial long, query_id long, id long, score long",
    )
    ranked = top_n_per_group(hits, ["serial"], [F.desc("score"), "id"], k)
    return ranked.select(
        "query_id", F.col("rank_no").alias("rank"), F.col("id").alias(id_col), "score"
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(quoted(id_col)).cast("long").alias("id"),
        F.col(quoted(vector_col)).alias("vector"),
    )
    if not dict(vectors.dtypes)["vector"].endswith("int>"):
        raise TypeError(
            f"{vector_col} must be an array of integers; quantize it first."
        )
    return vectors.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda value: value.isNotNull())
    )


def _materialize_vectors(vectors: DataFrame) -> tuple[DataFrame, float | None]:
    """Return the vectors with a ``serial`` surrogate key, along with their maximum L2 norm.

    Materializing keeps the generated keys stable across passes.
    """
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2))
    )
    return materialize_with_aggregates(
        vectors.withColumn("serial", F.monotonically_increasing_id()), F.max(norm)
    )


_Reducer = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


@dataclass(frozen=True)
class _TileGrid:
    """Partitioning of the score matrix into tiles. ``reach`` is an upper bound on the absolute value of any score."""

    query_blocks: int
    candidate_blocks: int
    reach: int
    skip_own_id: bool

    def apply(
        self, searches: DataFrame, candidates: DataFrame, reducer: _Reducer, schema: str
    ) -> DataFrame:
        """Score all pairs and union the output of ``reducer(searches, candidate ids, scores - low)`` for each batch."""

        def reduce_tile(tile_searches: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            if not (tile_searches.num_rows and tile_candidates.num_rows):
                return pa.table({})
            return pa.concat_tables(
                [
                    reducer(*batch)
                    for batch in self._strips(tile_searches, tile_candidates)
                ]
            )

        tasks = min(
            self.query_blocks * self.candidate_blocks, task_count(searches.sparkSession)
        )
        block_counts = {
            "query_block": self.query_blocks,
            "candidate_block": self.candidate_blocks,
        }
        tile = F.col("query_block").cast("long") * self.candidate_blocks + F.col(
            "candidate_block"
        )

        def group_by_tile(df: DataFrame, block_col: str, other_block_col: str):
            with_block = df.withColumn(
                block_col, F.pmod(F.xxhash64("serial"), F.lit(block_counts[block_col]))
            )
            replicated = with_block.withColumn(
                other_block_col,
                F.explode(
                    F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))
                ),
            )
            tiled = replicated.select(
                *df.columns,
                tile.alias("tile"),
                (tile % tasks).cast("int").alias("task"),
            )
            return tiled.repartitionById(tasks, "task").groupBy("task", "tile")

        left = group_by_tile(searches, "query_block", "candidate_block")
        return left.cogroup(
            group_by_tile(candidates, "candidate_block", "query_block")
        ).applyInArrow(reduce_tile, schema)

    def _strips(
        self, searches: pa.Table, candidates: pa.Table
    ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        candidates = candidates.sort_by("id")
        ids = candidates["id"].to_numpy()
        dtype = np.float64 if self.reach < _MAX_EXACT_DOUBLE_INT else np.int64
        candidate_matrix = _as_matrix(candidates["vector"], dtype)
        batch_size = max(_SCORES_PER_BATCH // max(len(ids), 1024), 1)
        for start in range(0, searches.num_rows, batch_size):
            batch = searches.slice(start, batch_size)
            query_matrix = _as_matrix(batch["vector"], dtype)
            dim = min(query_matrix.shape[1], candidate_matrix.shape[1])
            excess = (query_matrix[:, :dim] @ candidate_matrix[:, :dim].T).astype(
                np.int64
            ) - batch["low"].to_numpy()[:, None]
            if self.skip_own_id:
                excess[batch["id"].to_numpy()[:, None] == ids] = -1
            yield batch, ids, excess


def _as_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _make_histogram_reducer(range_bits: int, bin_bits: int) -> _Reducer:
    num_bins = 1 << (range_bits - bin_bits)

    def build_histograms(
        searches: pa.Table, _: np.ndarray, excess: np.ndarray
    ) -> pa.Table:
        # Extra underflow and overflow bins collect the out-of-range scores.
        flat_bins = (
            np.clip(excess >> bin_bits, -1, num_bins)
            + 1
            + (num_bins + 2) * np.arange(len(excess))[:, None]
        )
        counts = np.bincount(
            flat_bins.ravel(), minlength=len(excess) * (num_bins + 2)
        ).reshape(len(excess), -1)[:, 1:-1]
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        # Prune bins with at least ``wanted`` higher scores in this tile alone; they cannot contain the k-th score.
        query_idx, bin_idx = np.nonzero(
            (counts > 0) & (count_above < searches["wanted"].to_numpy()[:, None])
        )
        return pa.table(
            {
                "serial": searches["serial"].take(query_idx),
                "bin": bin_idx,
                "count": counts[query_idx, bin_idx],
            }
        )

    return build_histograms


def _narrow_searches(
    searches: DataFrame, counts: DataFrame, bin_bits: int
) -> DataFrame:
    """Narrow each query's score range to the lowest bin with fewer than ``wanted`` scores above it."""
    histogram = counts.groupBy("serial", "bin").agg(F.sum("count").alias("count"))
    count_above = F.sum("count").over(
        Window.partitionBy("serial").orderBy(F.desc("bin"))
    ) - F.col("count")
    entries = histogram.select(
        "serial", F.struct("bin", count_above.alias("higher")).alias("entry")
    )
    bins = entries.groupBy("serial").agg(F.collect_list("entry").alias("bins"))
    target = F.array_min(F.filter("bins", lambda entry: entry.higher < F.col("wanted")))
    updates = {
        "low": F.col("low") + F.shiftleft(target.bin, bin_bits),
        "wanted": F.col("wanted") - target.higher,
    }
    return searches.join(bins.hint("merge"), "serial").withColumns(updates).drop("bins")


def _select_hits(searches: pa.Table, ids: np.ndarray, excess: np.ndarray) -> pa.Table:
    """Select all candidates above the k-th score, plus up to ``wanted`` tied with it, preferring smaller ids."""
    is_tied = excess == 0
    within_tie_limit = (
        is_tied.cumsum(axis=1, dtype=np.int32) <= searches["wanted"].to_numpy()[:, None]
    )
    query_idx, candidate_idx = np.nonzero((excess > 0) | (is_tied & within_tie_limit))
    matched = searches.select(["serial", "id", "low"]).take(query_idx)
    scores = excess[query_idx, candidate_idx] + matched["low"].to_numpy()
    return pa.table(
        {
            "serial": matched["serial"],
            "query_id": matched["id"],
            "id": ids[candidate_idx],
            "score": scores,
        }
    )
