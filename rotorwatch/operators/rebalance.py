"""Class rebalancing by synthetic minority oversampling (Chawla et al., "SMOTE", JAIR 2002)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.draws import uniform
from rotorwatch.operators.neighbors import nearest_neighbors
from rotorwatch.operators.ordered import with_position
from rotorwatch.operators.prepare import label_counts
from rotorwatch.operators.projections import projected_neighbors
from rotorwatch.operators.skew import fits_broadcast, skew_aware_join
from rotorwatch.parallel import run_concurrently, shuffle_partition_count
from rotorwatch.workspace import (
    select_materialized,
    materialize_small_with_aggregates,
    materialize,
    materialize_from,
    materialize_with_aggregates,
)

NEIGHBORS = 5
SEARCHES = ("exact", "projections")

# Takes the row count of a balanced group and returns a filter on ``row_index`` that selects the required rows.
RowPredicate = Callable[[Column], Column]

_ROW_INDEX = "if(synthetic = 1, -1 - sample_no, sample_no) AS row_index"


def smote(
    train_df: DataFrame,
    k: int = NEIGHBORS,
    seed: int = 42,
    by: Sequence[str] = (),
    search: str = "exact",
    wanted: RowPredicate | None = None,
) -> DataFrame:
    """Oversample the minority class of each ``by`` group until both classes are the same size.

    Each synthetic row is interpolated at a random fraction ``gap`` between a random minority row (``base_row``) and
    one of its ``k`` nearest neighbours (``neighbor_row``). Returns ``by, synthetic, sample_no, true_label, base_row,
    neighbor_row, gap, features``. ``sample_no`` is the ``row_index`` for original rows and a zero-based index within
    the group for synthetic rows. Raises ``ValueError`` if a class that needs oversampling has ``k`` rows or fewer.

    The neighbour ``search`` is 'exact' regardless of input size unless set to 'projections'. If the ``wanted``
    predicate is given, only matching rows are generated and only their base rows need a neighbour search. The
    predicate sees synthetic rows as ``row_index`` -1, -2 and so on.
    """
    if search not in SEARCHES:
        raise ValueError(
            f"Unknown neighbour search {search!r}; choose from {', '.join(SEARCHES)}."
        )
    stratum_keys = [*by, "true_label"]
    class_counts = label_counts(train_df, by).selectExpr(
        *by,
        "2 * greatest(negatives, positives) AS balanced_rows",
        "posexplode(array(negatives, positives)) AS (true_label, class_rows)",
    )
    class_counts = class_counts.withColumn(
        "needed", F.expr("balanced_rows div 2 - class_rows")
    )
    class_counts, min_class_size = materialize_small_with_aggregates(
        class_counts, F.expr("min(if(needed > 0, class_rows, NULL))")
    )
    if min_class_size is not None and min_class_size <= k:
        undersized_class = (
            class_counts.filter(f"needed > 0 AND class_rows <= {k}")
            .select(*stratum_keys, "class_rows")
            .first()
        )
        raise ValueError(
            f"Rebalancing takes at least {k + 1} rows of the rarer class: {undersized_class.asDict()}"
        )

    original_df = train_df.select(*stratum_keys, "row_index", "features")
    with_counts_df = skew_aware_join(original_df, class_counts, stratum_keys)
    minority_df, num_features = materialize_with_aggregates(
        with_counts_df.filter("needed > 0"), F.max(F.size("features"))
    )
    if wanted:
        original_df = with_counts_df.filter(
            wanted(F.coalesce("balanced_rows", F.lit(0)))
        )
        samples = materialize(_draw_synthetic_samples(minority_df, by, k, seed, wanted))
        base_rows = materialize(
            samples.selectExpr("base_row AS row_index", "true AS is_base").distinct()
        )
        neighbors = _neighbors(
            minority_df,
            skew_aware_join(minority_df, base_rows, ["row_index"]),
            by,
            k,
            seed,
            search,
        )
    else:
        flagged_df = minority_df.withColumn("is_base", F.lit(True))
        jobs = [
            lambda: _draw_synthetic_samples(minority_df, by, k, seed, None),
            lambda: _neighbors(minority_df, flagged_df, by, k, seed, search),
        ]
        samples, neighbors = run_concurrently(train_df.sparkSession, jobs)
    # Use one expression per dimension: zip_with has no codegen support and would box every synthetic value.
    interpolation_sql = ", ".join(
        f"base[{dim}] + gap * (neighbor[{dim}] - base[{dim}])"
        for dim in range(num_features or 0)
    )
    synthetic_df = skew_aware_join(
        samples, neighbors, ["base_row", "rank_no"], "inner"
    ).selectExpr(
        *by,
        "1 AS synthetic",
        "sample_no",
        "true_label",
        "base_row",
        "neighbor_row",
        "gap",
        f"array({interpolation_sql}) AS features",
    )
    original_df = original_df.selectExpr(
        *by, "0 AS synthetic", "row_index AS sample_no", "true_label", "features"
    )
    return synthetic_df.unionByName(original_df, allowMissingColumns=True)


def balanced_examples(
    train_df: DataFrame,
    seed: int = 42,
    by: Sequence[str] = (),
    search: str = "exact",
    wanted: RowPredicate | None = None,
) -> DataFrame:
    """Materialize the output of :func:`smote` as examples. Synthetic rows get a negative ``row_index``."""

    def build_examples() -> DataFrame:
        balanced_df = smote(train_df, seed=seed, by=by, search=search, wanted=wanted)
        return balanced_df.selectExpr(*by, _ROW_INDEX, "true_label", "features")

    return materialize_from(train_df.sparkSession, build_examples)


def _neighbors(
    minority_df: DataFrame,
    flagged_df: DataFrame,
    by: Sequence[str],
    k: int,
    seed: int,
    search: str,
) -> DataFrame:
    """Return the ``k`` neighbour vectors for at least the rows that have ``is_base`` set in ``flagged_df``."""
    if search == "exact":
        knn_df = nearest_neighbors(flagged_df, k, by, only=F.col("is_base"))
    else:
        knn_df = projected_neighbors(minority_df, k, by, seed)
    pairs = knn_df.selectExpr("row_index AS base_row", "rank_no", "neighbor_row")
    vectors = select_materialized(
        minority_df, neighbor_row="row_index", neighbor="features"
    )
    if not fits_broadcast(vectors):
        # A salted join reads its left side twice, which would recompute the neighbour search.
        pairs = materialize(pairs)
    return materialize(skew_aware_join(pairs, vectors, ["neighbor_row"], "inner"))


def _draw_synthetic_samples(
    minority_df: DataFrame,
    by: Sequence[str],
    k: int,
    seed: int,
    wanted: RowPredicate | None,
) -> DataFrame:
    """Draw a ``base_row`` with its vector, a neighbour ``rank_no`` and a ``gap`` for each synthetic sample.

    Sample numbers are split into sqrt(needed) ranges that are repartitioned before being exploded, so no single task
    generates an entire group.
    """
    indexed_df = materialize(with_position(minority_df, [*by, "row_index"], "position"))
    class_groups = indexed_df.groupBy(
        *by, "true_label", "class_rows", "needed", "balanced_rows"
    )
    ranges = class_groups.agg(F.min("position").alias("first_member")).withColumn(
        "run_rows", F.ceil(F.sqrt("needed"))
    )
    ranges = ranges.withColumn(
        "run_start", F.expr("explode(sequence(0L, needed - 1, run_rows))")
    )
    samples = ranges.repartition(
        shuffle_partition_count(minority_df.sparkSession), *by, "run_start"
    ).withColumn(
        "sample_no",
        F.expr("explode(sequence(run_start, least(run_start + run_rows, needed) - 1))"),
    )
    if wanted:
        samples = samples.selectExpr("*", "1 AS synthetic", _ROW_INDEX).filter(
            wanted(F.col("balanced_rows"))
        )
    base_draw, rank_draw, gap = (
        uniform(seed, purpose, *by, "sample_no")
        for purpose in ("base", "neighbor", "gap")
    )
    draws = samples.select(
        *by,
        "true_label",
        "sample_no",
        (F.col("first_member") + F.floor(base_draw * F.col("class_rows"))).alias(
            "position"
        ),
        (F.floor(rank_draw * k) + 1).cast("int").alias("rank_no"),
        gap.alias("gap"),
    )
    return skew_aware_join(
        draws,
        select_materialized(
            indexed_df, "position", base_row="row_index", base="features"
        ),
        ["position"],
        "inner",
    )
