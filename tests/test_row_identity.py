"""Tests for validating that an existing ``row_index`` uniquely identifies each row."""

from unittest.mock import Mock

import pytest

from rotorwatch.operators.prepare import with_row_index


def test_uniqueness_check_groups_consecutive_indexes_into_buckets(spark, monkeypatch):
    df = spark.range(6400).toDF("row_index")
    group_by = type(df).groupBy
    group_by_spy = Mock(wraps=group_by)
    monkeypatch.setattr(type(df), "groupBy", lambda *args: group_by_spy(*args))
    assert with_row_index(df) is df
    assert [
        group_by(*call.args).count().count() for call in group_by_spy.call_args_list
    ] == [100]


@pytest.mark.parametrize(
    ("kind", "top"), [("tinyint", 2**7), ("int", 2**31), ("bigint", 2**63)]
)
def test_rejects_duplicate_or_null_integer_row_index(spark, kind, top):
    def make_index_df(*extra_values):
        values = ", ".join(
            map(str, (-top, -65, -64, -1, 0, 31, 32, 63, 64, top - 1, *extra_values))
        )
        return spark.sql(
            f"SELECT explode(CAST(array({values}) AS array<{kind}>)) AS row_index"
        )

    assert with_row_index(make_index_df()).count() == 10
    for invalid_value, reported_value in ((-top, -top), (63, 63), ("NULL", None)):
        with pytest.raises(ValueError, match=f"but {reported_value} occurs"):
            with_row_index(make_index_df(invalid_value))
