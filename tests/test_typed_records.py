"""Tests for parsing the sensor fields of uploaded records as numbers."""

import math
from itertools import product

from pyspark.sql import functions as F

from rotorwatch.functions.text import to_number, to_numbers
from rotorwatch.names import SENSORS
from rotorwatch.operators.uploads import readable_uploads, typed_records
from tests.support import get_physical_plan, collect_sorted_rows

# All of these values, including the malformed ones, are synthetic test data.
EDGE_CASE_CELLS = [
    None,
    " 1 ",
    "+1",
    "1e3",
    "1e999",
    "9" * 400,
    "-inf",
    "NaN",
    "1d",
    "1f",
    "0x1p3",
    "1\n",
    "\x011",
    "١",
]


def test_array_conversion_matches_scalar_conversion(spark):
    short_strings = [
        "".join(chars)
        for length in range(5)
        for chars in product("-.,07", repeat=length)
    ]
    cells_df = spark.createDataFrame(
        [(cell,) for cell in short_strings + EDGE_CASE_CELLS], "cell string"
    )
    converted = cells_df.select(
        to_number("cell"), to_numbers(F.array(F.lit("2.5"), "cell", F.lit("-3")))
    ).collect()
    assert all(repr(array) == repr([2.5, scalar, -3.0]) for scalar, array in converted)
    assert {None, 0.7, -7.0, 1000.0, math.inf} < {scalar for scalar, _ in converted}


def test_conversion_is_planned_once_regardless_of_sensor_count(spark):
    # Synthetic CSV file with an infinite value, a decimal comma and a record with a missing field.
    uploads_df = spark.createDataFrame(
        [(1, 'b,a\n1,-2.5\ninf,1e1\n"1,5",3\n4')], "upload_id long, content string"
    )
    narrow_df, wide_df = (
        typed_records(readable_uploads(uploads_df), sensors)
        for sensors in (["a", "b", "absent"], SENSORS)
    )
    expected = [
        (0, -2.5, 1.0, None),
        (1, 10.0, None, None),
        (2, 3.0, None, None),
        (3, None, 4.0, None),
    ]
    assert collect_sorted_rows(narrow_df, "record_no", "a", "b", "absent") == expected
    assert get_physical_plan(wide_df).count("RLIKE") == get_physical_plan(
        narrow_df
    ).count("RLIKE")
