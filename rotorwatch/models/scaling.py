"""Feature standardisation, so that no sensor dominates distances because of its scale."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.sources import filesystem


@dataclass(frozen=True)
class Standardizer:
    """A fitted scaler holding each feature's mean and population standard deviation."""

    spark: SparkSession
    means: Sequence[float]
    deviations: Sequence[float]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``(value - mean) / stddev``, treating a stddev of 0 as 1. Nulls are preserved."""
        scaled_sql = ", ".join(
            f"(features[{axis}] - {mean!r}D) / {stddev or 1.0!r}D"
            for axis, (mean, stddev) in enumerate(zip(self.means, self.deviations))
        )
        return df.withColumn(
            "features", F.expr(f"if(features IS NULL, NULL, array({scaled_sql}))")
        )

    def table(self, sensors: Sequence[str]) -> DataFrame:
        """Return a DataFrame of ``sensor, mean, deviation`` in feature order."""
        columns = {"sensor": sensors, "mean": self.means, "deviation": self.deviations}
        return self.spark.tvf.inline(
            F.arrays_zip(*(F.lit(list(values)) for values in columns.values()))
        ).toDF(*columns)

    def save(self, folder: str) -> None:
        stats = {"means": self.means, "deviations": self.deviations}
        filesystem.write_text(self.spark, f"{folder}/scales.json", json.dumps(stats))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Standardizer":
        return cls(
            spark, **json.loads(filesystem.read_text(spark, f"{folder}/scales.json"))
        )


def fit_standardizer(df: DataFrame) -> Standardizer:
    """Compute ``features`` statistics in one pass. Raises ``ValueError`` on empty input or if a statistic overflows."""
    values_df = df.select(F.posexplode("features").alias("axis", "value"))
    stats = sorted(
        values_df.groupBy("axis").agg(F.avg("value"), F.stddev_pop("value")).collect()
    )
    if not stats:
        raise ValueError("Standardising needs at least one row to learn from.")
    _, means, stddevs = zip(*stats)
    if not all(map(math.isfinite, means + stddevs)):
        raise ValueError(
            "The feature values are too extreme for their mean and deviation to be computed."
        )
    return Standardizer(df.sparkSession, means, stddevs)
