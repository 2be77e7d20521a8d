"""Tests that per-task memory usage does not grow with partition size."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rotorwatch.workspace import materialize


def test_large_partition_is_written_in_small_row_groups(spark):
    materialized_df = materialize(
        spark.range(0, 200_000, 1, 1).select(
            F.array(*map(F.rand, range(18))).alias("features")
        )
    )
    (footer,) = map(pq.read_metadata, materialized_df.inputFiles())
    row_group_bytes = [
        footer.row_group(i).total_byte_size for i in range(footer.num_row_groups)
    ]
    assert (
        footer.num_rows == 200_000
        and sum(row_group_bytes) > 25 << 20
        and max(row_group_bytes) < 10 << 20
    )
