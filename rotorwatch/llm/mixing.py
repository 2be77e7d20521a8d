"""Resample sources to match target weights using systematic sampling (Madow, 1949).

A document's expected copy count is its source's ``target / source_size``. Expected counts are accumulated within each
source and shifted by a single random offset, and a document is emitted once for every integer in its interval of the
cumulative sum. Sorting by length samples long and short documents evenly, so each source deviates from its target by
less than the length of its longest document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.draws import uniform
from rotorwatch.functions.numbers import finite_or_null, quoted
from rotorwatch.llm.rows import (
    field,
    prefix_with_row_key,
    restore_columns,
    hashable_row,
)
from rotorwatch.llm.words import word_count
from rotorwatch.operators.ordered import SortedRanges, with_position
from rotorwatch.operators.skew import skew_aware_join
from rotorwatch.workspace import materialize

# Decimal sums are exact, so the partition boundaries of the prefix sum cannot affect the sample.
_EXACT_DECIMAL = "decimal(28, 13)"


@dataclass(frozen=True)
class MixOptions:
    """The mix targets ``scale`` times the corpus word count and uses each source at most ``max_repeats`` times."""

    scale: float = 1.0
    max_repeats: int = 3
    seed: int = 42
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self):
        if self.scale < 0 or self.max_repeats < 1:
            raise ValueError(
                "A mix needs a scale of 0 or more and must allow each document at least once."
            )


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``source, weight``, cycling through ``pattern`` over the sources in code point order, nulls last."""
    sources = docs.select(F.col(quoted(source_col)).alias("source")).distinct()
    ranked = with_position(sources, [F.asc_nulls_last("source")], "position")
    weight = F.lit([float(value) for value in pattern])[
        (F.col("position") % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, options: MixOptions = MixOptions()
) -> DataFrame:
    """Return each row's id, ``source``, ``size`` in words, ``source_size``, source ``target`` and ``copies``.

    ``weights`` has the columns ``source`` and ``weight``. Targets are proportional to the weights, and a capped
    source's shortfall is redistributed to the others. Sources with no positive weight or no words get no copies.

    Null is treated as a regular source. Null or empty text has size 0, and long texts are not truncated. Duplicate
    rows and rows with null or duplicate ids are sampled individually. Ties in size are broken by id, then content.
    Other columns are dropped. Empty input gives empty output. Results do not depend on input order or partitioning.
    """
    sampled = _sample_copy_counts(_with_row_key(docs, options), weights, options)
    id_cols = [
        F.col("key.id").alias(options.id_col),
        F.col("source.name").alias("source"),
    ]
    return sampled.select(*id_cols, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame, weights: DataFrame, options: MixOptions = MixOptions()
) -> DataFrame:
    """Return each row of ``docs``, unchanged, repeated according to its copy count from :func:`plan_mix`."""
    keyed = _with_row_key(docs, options)
    copy_counts = (
        _sample_copy_counts(keyed, weights, options)
        .filter("copies > 0")
        .select("key", "copies")
    )
    sampled = keyed.dropDuplicates(["key"]).join(copy_counts.hint("merge"), "key")
    return restore_columns(
        sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )


def _with_row_key(docs: DataFrame, options: MixOptions) -> DataFrame:
    return prefix_with_row_key(docs, options.id_col, hashable_row(docs))


def _source_key(name: Column) -> Column:
    """Build a null-safe join key. Nulls compare equal when wrapped in a struct."""
    return F.struct(name.alias("name")).alias("source")


def _sample_copy_counts(
    keyed: DataFrame, weights: DataFrame, options: MixOptions
) -> DataFrame:
    """Sample each row's copy count, using only keys and sizes to avoid sorting the text."""
    doc_sizes = materialize(
        keyed.select(
            "key",
            _source_key(field(options.source_col)),
            word_count(field(options.text_col)).alias("size"),
        )
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = skew_aware_join(
        doc_sizes, _compute_source_targets(doc_sizes, weights, options), ["source"]
    ).withColumns(
        {"expected": rate.cast(_EXACT_DECIMAL), "origin": F.spark_partition_id()}
    )
    ranges = SortedRanges(rates, ["source"], ["size", "key", "origin"])
    cumulative = ranges.with_columns(through=ranges.running_sum("expected"))
    end = F.col("through").cast(_EXACT_DECIMAL) + uniform(
        options.seed, "mix", "source"
    ).cast(_EXACT_DECIMAL)
    return cumulative.withColumn(
        "copies", (F.floor(end) - F.floor(end - F.col("expected"))).cast("int")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, options: MixOptions
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the remainder."""
    weight = F.col("weight")
    max_weights = weights.groupBy(_source_key(F.col("source"))).agg(
        F.max(finite_or_null(weight)).alias("weight")
    )
    sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sizes.join(max_weights, "source", "left").withColumn(
            "weight", F.greatest(weight, F.lit(0.0))
        )
    )
    cap = F.col("source_size") * options.max_repeats

    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = F.sum("source_size") * options.scale - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "source", "source_size", F.least(weight * level, cap).alias("target")
            )
        level = next_level
