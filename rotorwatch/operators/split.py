"""Exact-size stratified train/test splits that avoid shuffling the input rows."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.draws import lowest_draws_filter, uniform
from rotorwatch.functions.numbers import quoted
from rotorwatch.operators.ordered import with_position
from rotorwatch.operators.prepare import USABLE, label_counts
from rotorwatch.operators.skew import skew_aware_join
from rotorwatch.workspace import (
    materialize_small,
    materialize_small_with_aggregates,
    materialize,
    measure_size,
)

# The q-th smallest of c uniform draws lies within BAND_WIDTH / sqrt(c) of q/c, except with probability below 1e-20.
BAND_WIDTH = 6.0


def holdout_row_count(
    class_size_sql: str, total_size_sql: str, label: int, test_size: float
) -> Column:
    """Return the holdout row count for one of two classes, given SQL expressions for the class and total sizes.

    The ``ceil(test_size * total size)`` holdout rows are allocated by the largest remainder method, with ties going
    to label 0. Decimals keep the products exact where 64-bit integers would overflow.
    """
    if not 0 < test_size < 1:
        raise ValueError(
            f"The test share must lie strictly between 0 and 1, not {test_size}."
        )
    test_fraction = Fraction(test_size).limit_denominator(10**6)
    total = f"CAST(greatest({total_size_sql}, 1) AS DECIMAL(19))"
    holdout_total = f"(({total} * {test_fraction.numerator} + {test_fraction.denominator - 1}) div {test_fraction.denominator})"
    return F.expr(
        f"(2 * CAST({holdout_total} AS DECIMAL(19)) * ({class_size_sql}) + {total} - {label}) div (2 * {total})"
    )


def stratified_split(
    examples: DataFrame, test_size: float = 0.2, seed: int = 42, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test'), stratified by ``true_label`` within each ``by`` group.

    Each row gets a random sort key derived from its ``row_index``, and the lowest keys in each class are held out.
    Only the cutoff per class is needed: one pass counts the classes and another finds the cutoffs. ``examples`` is
    therefore scanned three times, twice for its key columns only. Raises ``ValueError`` if a class has exactly one
    row, or if duplicate ``row_index`` values prevent an exact split.
    """
    stratum_keys = [*by, "true_label"]
    holdout_counts, min_class_size, expected_cutoff_count = (
        materialize_small_with_aggregates(
            _holdout_counts(examples, by, test_size),
            F.expr("min(nullif(_rows, 0))"),
            F.expr("count(nullif(_quota, 0))"),
        )
    )
    if min_class_size == 1:
        singleton_class = (
            holdout_counts.filter("_rows = 1").select(*stratum_keys).first()
        )
        raise ValueError(
            f"A class with a single row cannot be split: {singleton_class.asDict()}"
        )
    sort_key = F.struct(uniform(seed, "split", "row_index").alias("draw"), "row_index")
    sort_keys_df = skew_aware_join(
        examples.select(*stratum_keys, sort_key.alias("_ticket")),
        holdout_counts,
        stratum_keys,
        "inner",
    )
    cutoffs = materialize_small(
        _holdout_cutoffs(sort_keys_df, stratum_keys), expected_cutoff_count
    )
    if measure_size(cutoffs).rows != expected_cutoff_count:
        raise ValueError(
            "No cut holds out exactly a class's share; row_index must be unique."
        )
    split = F.when(sort_key <= F.col("_cut"), "test").otherwise("train")
    return skew_aware_join(examples, cutoffs, stratum_keys).select(
        *map(quoted, examples.columns), split.alias("split")
    )


def _holdout_counts(
    examples: DataFrame, by: Sequence[str], test_size: float
) -> DataFrame:
    class_structs = [
        F.struct(
            F.lit(label).alias("true_label"),
            F.col(count_col).alias("_rows"),
            holdout_row_count(
                count_col, "negatives + positives", label, test_size
            ).alias("_quota"),
        )
        for label, count_col in enumerate(("negatives", "positives"))
    ]
    return label_counts(examples, by).select(*by, F.inline(F.array(*class_structs)))


def _holdout_cutoffs(sort_keys_df: DataFrame, stratum_keys: list[str]) -> DataFrame:
    """Return the highest held-out sort key in each stratum.

    Keys well below the expected cutoff are only counted and those well above it are filtered out, which leaves
    a band of about 12 * sqrt(class size) keys to sort.
    """
    distance = F.expr("(_ticket.draw - _quota / _rows) * sqrt(_rows)")
    candidate_cutoff = F.when(distance >= -BAND_WIDTH, F.col("_ticket")).alias("_cut")
    counts = (
        sort_keys_df.filter(distance <= BAND_WIDTH)
        .groupBy(*stratum_keys, "_quota", candidate_cutoff)
        .count()
    )
    rank = F.sum("count").over(
        Window.partitionBy(*stratum_keys).orderBy(F.asc_nulls_first("_cut"))
    )
    return (
        counts.withColumn("_rank", rank)
        .filter("_rank = _quota")
        .select(*stratum_keys, "_cut")
    )


def group_folds(
    examples: DataFrame, group_col: str, num_folds: int, seed: int = 42
) -> DataFrame:
    """Add a zero-based ``fold`` shared by all rows with the same ``group_col`` value. Nulls form their own group.

    Groups are assigned round-robin in random order, so the number of groups per fold differs by at most one.
    """
    if num_folds < 2:
        raise ValueError(f"Cross-validation takes at least two folds, not {num_folds}.")
    keyed_df = examples.withColumn("_group", F.struct(group_col))
    groups = (
        keyed_df.select("_group")
        .distinct()
        .withColumn("_draw", uniform(seed, "fold", "_group"))
    )
    fold_assignments = with_position(groups, ["_draw", "_group"], "_turn").selectExpr(
        "_group", f"int(_turn % {num_folds}) AS fold"
    )
    return skew_aware_join(
        keyed_df, materialize(fold_assignments), ["_group"], "inner"
    ).drop("_group")


def bounded_sample(df: DataFrame, max_rows: int, draw: Column) -> DataFrame:
    """Sample up to ``max_rows`` rows from a materialized table, taking those with the lowest uniform ``draw``."""
    return (
        df.filter(lowest_draws_filter(draw, max_rows, F.lit(measure_size(df).rows)))
        .orderBy(draw)
        .limit(max_rows)
    )


def train_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter("split = 'train'")


def held_out(split_df: DataFrame) -> DataFrame:
    return split_df.filter("split = 'test'")


def stage_counts(
    examples: DataFrame, test_size: float = 0.2, usable_sql: str = USABLE
) -> DataFrame:
    """Return ``stage, true_label, row_count`` for the full, usable, train, test and resampled stages.

    Splitting and rebalancing produce exact sizes, so one aggregation derives the counts without running either.
    ``usable_sql`` is the SQL predicate that selects valid model inputs.
    """
    counts = examples.selectExpr(
        *(f"count_if(true_label = {label}) AS full_{label}" for label in (0, 1)),
        *(
            f"count_if(true_label = {label} AND ({usable_sql})) AS usable_{label}"
            for label in (0, 1)
        ),
    )
    counts = counts.withColumns(
        {
            f"test_{label}": holdout_row_count(
                f"usable_{label}", "usable_0 + usable_1", label, test_size
            )
            for label in (0, 1)
        }
    ).selectExpr(
        "*",
        *(f"usable_{label} - test_{label} AS train_{label}" for label in (0, 1)),
        *(
            f"if(train_{label} > 0, greatest(train_0, train_1), 0) AS resampled_{label}"
            for label in (0, 1)
        ),
    )
    stages = ("full", "usable", "train", "test", "resampled")
    stack_rows = [
        f"'{stage}', {label}, {stage}_{label}" for stage in stages for label in (0, 1)
    ]
    return counts.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (stage, true_label, row_count)"
    )
