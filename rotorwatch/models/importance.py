"""Sensor rankings by feature importance for tree models."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.operators.ordered import top_n_per_group

log = logging.getLogger(__name__)

TOP_FEATURES = 15


def top_features(
    models: Mapping[str, object], sensors: Sequence[str], count: int = TOP_FEATURES
) -> DataFrame | None:
    """Return the ``count`` most important sensors for each model: ``model, rank_no, sensor, importance``.

    Importance is the sensor's fraction of the model's total split gain, and is uniform for a model with no splits.
    Models without a ``gains`` method are skipped with a warning. Returns None if all models are skipped.
    """
    gain_dfs = []
    for name, model in models.items():
        if hasattr(model, "gains"):
            gain_dfs.append(model.gains().withColumn("model", F.lit(name)))
        else:
            log.warning("%s cannot tell which sensors matter to it.", name)
    if not gain_dfs:
        return None
    importance_df = reduce(DataFrame.unionByName, gain_dfs).select(
        "model",
        F.lit(list(sensors))[F.col("axis")].alias("sensor"),
        F.expr(
            f"coalesce(try_divide(gain, sum(gain) OVER (PARTITION BY model)), 1 / {len(sensors)}) AS importance"
        ),
    )
    ranked_df = top_n_per_group(
        importance_df, ["model"], [F.desc("importance"), "sensor"], count
    )
    return ranked_df.select("model", "rank_no", "sensor", "importance")
