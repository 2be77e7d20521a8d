"""Compare every query that has a SQL equivalent against DuckDB."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from rotorwatch.queries import (
    alerting,
    alerting_sql,
    evaluation,
    evaluation_sql,
    files,
    files_sql,
    operations,
    operations_sql,
    preparation,
    preparation_sql,
    streams,
    streams_sql,
)
from tests.fleet import write_degenerate_fleet
from tests.support import assert_matches_sql, get_physical_plan

MODULES = {
    alerting: alerting_sql,
    evaluation: evaluation_sql,
    files: files_sql,
    operations: operations_sql,
    preparation: preparation_sql,
    streams: streams_sql,
}
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in MODULES.items()
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
]


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during a test, including intermediate tables."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture(scope="module")
def barren_fleet(tmp_path_factory):
    return write_degenerate_fleet(tmp_path_factory.mktemp("barren"))


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_matches_sql_on_fleet_data_without_cross_joins_or_row_wise_udfs(
    spark, data_root, written_plans, query, statement
):
    data_dir = data_root / "sf0.01"
    result_df = query(spark, str(data_dir))
    assert_matches_sql(result_df, statement, data_dir)
    for plan in [*written_plans, get_physical_plan(result_df)]:
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_matches_sql_on_edge_cases_without_broadcasts(
    spark, as_if_large, awkward_fleet, query, statement
):
    assert_matches_sql(query(spark, str(awkward_fleet)), statement, awkward_fleet)


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_matches_sql_on_empty_tables_and_single_class_constant_scores(
    spark, barren_fleet, query, statement
):
    if query is preparation.minority_neighbors:
        with pytest.raises(ValueError, match="at least 6"):
            query(spark, str(barren_fleet))
    else:
        assert_matches_sql(query(spark, str(barren_fleet)), statement, barren_fleet)
