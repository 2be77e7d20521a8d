"""End-to-end pipeline tests and cluster requirements for all corpus queries. Low-quality and toxic text is synthetic."""

import inspect
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from rotorwatch.llm import queries
from rotorwatch.sources.tables import read_table
from rotorwatch.workspace import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_document_table,
    make_edge_case_rows,
    prose,
    sorted_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

QUERIES = [
    query
    for query in vars(queries).values()
    if inspect.isfunction(query)
    and list(inspect.signature(query).parameters) == ["spark", "data_dir"]
]
NATIVE_QUERIES = (
    queries.shard_assignments,
    queries.texts_without_repeated_chunks,
    queries.benchmark_leaks,
)
CLEAN = range(100, 400)
JUNK = range(400, 460)
ABUSE = range(460, 520)
COPIES = range(520, 540)
LEAKS = range(540, 550)


def write_corpus(
    output_dir, rows: list[tuple], labels: list[tuple], benchmark_items: list[str]
) -> str:
    labels_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    tables = {
        "documents": make_document_table(rows),
        "labels": pa.Table.from_pylist(
            [dict(zip(labels_schema.names, row)) for row in labels], labels_schema
        ),
        "benchmark": pa.table(
            {
                "item_id": np.arange(len(benchmark_items)),
                "text": pa.array(benchmark_items, pa.string()),
            }
        ),
        "pages": pa.schema(
            {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
        ).empty_table(),
        "embeddings": pa.schema(
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
        ).empty_table(),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    benchmark_item = prose(20, "item")
    texts = {n: prose(80 + n % 50, n) for n in range(100, 550)}
    texts |= {n: texts[n].upper().replace(" ", "$$$ ") for n in JUNK}
    texts |= {n: f"{texts[n]} nitwit" for n in ABUSE}
    texts |= {n: texts[100 + n % 2].replace(" ", "  ", n % 5) for n in COPIES}
    texts |= {n: f"{texts[n]} {benchmark_item}" for n in LEAKS}
    rows = [(n, text, "abc"[n % 3]) for n, text in texts.items()]
    labels = [(n, int(n not in JUNK), int(n in ABUSE)) for n in texts if n % 4]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), rows, labels, [benchmark_item]
    )


def test_each_stage_removes_exactly_its_target_documents(spark, planted):
    docs, ids_by_stage = (
        with_conflicting_columns(
            read_table(spark, planted, "documents"), "keep", "contaminated"
        ),
        {},
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, planted))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    assert ids_by_stage["quality"] == Counter([*CLEAN, *COPIES, *LEAKS])
    assert ids_by_stage["near_dedup"] == Counter([*CLEAN, *LEAKS])
    assert ids_by_stage["decontamination"] == Counter(CLEAN)
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"] and set(
        ids_by_stage["mixing"]
    ) < set(CLEAN)
    source_counts = Counter(doc_id % 3 for doc_id in ids_by_stage["mixing"].elements())
    assert [
        source_counts[n] / source_counts.total() for n in range(3)
    ] == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.01)
    assert docs.select("shard", "slot").distinct().count() == source_counts.total()
    assert_conflicting_columns_preserved(docs)


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.mix_to_weights],
)
def test_join_stages_shuffle_document_text_once(spark, planted, stage):
    plan = get_physical_plan(
        stage(spark, read_table(spark, planted, "documents"), planted)
    )
    shuffle_column_counts = re.findall(
        r"Exchange\nInput \[(\d+)\].*\nArguments: hashpartitioning\((?:cast\()?key",
        plan,
    )
    assert sum(int(count) >= 5 for count in shuffle_column_counts) == 1


def test_result_is_unchanged_by_write_task_retries(spark, planted, monkeypatch):
    def fail_after_last_batch(batches):
        yield from batches
        task = TaskContext.get()
        if task.attemptNumber() == 0 and task.partitionId() % 2 == 0:
            raise RuntimeError("executor lost")

    def init_flaky_writer(writer, df):
        original_init(writer, df.mapInArrow(fail_after_last_batch, df.schema))

    expected = sorted_rows(corpus_pipeline.run(spark, planted))
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(DataFrameWriter, "__init__", init_flaky_writer)
    assert sorted_rows(corpus_pipeline.run(spark, planted)) == expected


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    result = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, make_edge_case_rows(), [(None, None, None)], [None, ""]),
    )
    row_counts = Counter(
        map(tuple, result.select("doc_id", "text", "source").collect())
    )
    assert (
        row_counts
        and set(row_counts) <= set(make_edge_case_rows())
        and max(row_counts.values()) <= 3
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows_and_plan_avoids_cross_joins_and_row_udfs(
    spark, tmp_path, plan_nodes, query
):
    result = query(spark, write_corpus(tmp_path, [], [], []))
    nodes = plan_nodes(result)
    assert result.collect() == []
    assert "Project" in nodes and not nodes & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }
    assert query not in NATIVE_QUERIES or not any(
        "Arrow" in node or "Pandas" in node for node in nodes
    )
