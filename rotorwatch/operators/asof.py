"""As-of joins: match each row to the nearest event before or after it.

Rows and events are unioned into one timeline, and the nearest event is forward- or back-filled. This is linear in both
inputs, whereas a join on the key with a time condition pairs every row of a hot key with every one of its events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.operators.ordered import SortedRanges


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    row_identity: Sequence[str],
    forward: bool = False,
) -> DataFrame:
    """Add ``event``, a struct of the non-key columns of the latest event at or before each row's time; null if none.

    With ``forward``, match the earliest event at or after it. Timestamp ties are broken by the other event columns.
    A null key or time matches nothing. ``row_identity`` lets rows that share a timestamp be spread across tasks.
    """
    value_columns = [name for name in events.columns if name not in (key, event_time)]
    event_struct = F.struct(event_time, *value_columns).alias("_event")
    valid_events = events.dropna(subset=[key, event_time]).select(
        key, F.col(event_time).alias("_time"), event_struct
    )
    timeline = df.withColumn("_time", F.col(row_time)).unionByName(
        valid_events, allowMissingColumns=True
    )
    timeline = timeline.withColumn("_is_row", F.isnull("_event"))
    sort_order = F.desc_nulls_first if forward else F.asc_nulls_first
    ranges = SortedRanges(
        timeline, [key], [sort_order("_time"), "_is_row", *row_identity]
    )
    nearest_event = (
        ranges.running_min("_event") if forward else ranges.running_max("_event")
    )
    return (
        ranges.with_columns(event=nearest_event)
        .filter("_is_row")
        .select(*df.columns, "event")
    )
