"""Site lookup from the turbine registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.names import DEFAULT_SITE
from rotorwatch.operators.skew import skew_aware_join


def with_site(
    df: DataFrame, turbines: DataFrame, default: str = DEFAULT_SITE
) -> DataFrame:
    """Add ``site_name`` from the registry by exact match on ``turbine_id``, falling back to ``default``.

    Uses a skew-aware join because the registry grows with the fleet and a single turbine may dominate ``df``.
    """
    joined_df = skew_aware_join(
        df, turbines.select("turbine_id", "site_name"), ["turbine_id"]
    )
    return joined_df.withColumn("site_name", F.coalesce("site_name", F.lit(default)))
