import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture
def plan_nodes(monkeypatch):
    """Return a function that collects the physical plan node names of a result and of all intermediate writes."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan)
    return lambda df: set(
        re.findall(
            r"^\(\d+\) (\w+)", "\n".join([*plans, get_physical_plan(df)]), re.MULTILINE
        )
    )
