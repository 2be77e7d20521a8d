"""Tests that streaming output is unaffected by micro-batch boundaries or crashes before a commit."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rotorwatch.parallel import run_concurrently
from rotorwatch.plans.deploy import Deployment
from rotorwatch.queries import files_sql, streams, streams_sql
from rotorwatch.sources.tables import read_table, stream_table
from rotorwatch.streaming.alerts import write_alerts_to_outbox
from rotorwatch.streaming.readings import score_readings
from rotorwatch.streaming.runner import start_foreach_batch
from rotorwatch.workspace import materialize, get_shared_folder
from tests.fleet import make_arrow_table, make_edge_case_rows
from tests.support import SMALL_MODEL_OPTIONS, assert_matches_sql, collect_sorted_rows

SOURCES = {
    "stream_reading_files": "csv_uploads",
    "stream_union_alerts": "classifier_scores",
    "stream_sms_messages": "alert_feed",
    "stream_alert_episodes": "alert_feed",
    "stream_probability_sweep": "classifier_scores",
    "stream_site_alert_counts": "classifier_scores",
    "stream_turbine_status": "classifier_scores",
    "stream_top_anomalies": "detector_scores",
}


def append_input_file(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), table_dir / f"{uuid4().hex}.parquet"
    )


def delete_last_commit(out_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = out_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def list_scratch_tables(spark) -> set[Path]:
    return set(
        Path(get_shared_folder(spark).removeprefix("file:")).glob(
            "rotorwatch-scratch-*/*"
        )
    )


def make_alert_row(row_index: int, hour: float = 0, triggered_by: str = "RF") -> tuple:
    read_at = datetime(2025, 3, 1) + timedelta(hours=hour)
    return (
        1,
        row_index,
        1,
        0.9,
        0.9,
        1,
        0,
        "T1",
        triggered_by,
        0.5,
        0.5,
        "best_f1",
        "best_f1",
        read_at,
        read_at,
    )


@pytest.mark.parametrize("name", SOURCES)
def test_stream_resumes_and_replays_without_data_loss_or_duplicates(
    spark, tmp_path, name
):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    rows_by_table = make_edge_case_rows()
    for static_table in ("turbines", "policy_changes"):
        append_input_file(data_dir, static_table, rows_by_table[static_table])
    for batch_index in range(3):
        append_input_file(
            data_dir, SOURCES[name], rows_by_table[SOURCES[name]][batch_index::3]
        )
        if batch_index == 2:
            delete_last_commit(out_dir)
        result_df = getattr(streams, name)(spark, str(data_dir), str(out_dir))
        assert_matches_sql(result_df, getattr(streams_sql, name.upper()), data_dir)


def test_new_checkpoint_with_existing_output_table_raises(spark, tmp_path):
    append_input_file(tmp_path, "alert_feed", [make_alert_row(0)])
    streams.stream_sms_messages(spark, str(tmp_path), str(tmp_path / "first"))
    shutil.copytree(tmp_path / "first" / "outbox", tmp_path / "second" / "outbox")
    with pytest.raises(StreamingQueryException, match="written by another stream"):
        streams.stream_sms_messages(spark, str(tmp_path), str(tmp_path / "second"))


def test_materialized_tables_are_cleaned_up_after_batch(spark, tmp_path):
    append_input_file(tmp_path, "alert_feed", [make_alert_row(0)])
    tables_before = list_scratch_tables(spark)
    tables_during = set()

    def process_batch(batch_df, _):
        run_concurrently(spark, [lambda: materialize(batch_df)] * 2)
        tables_during.update(list_scratch_tables(spark))

    feed_df = stream_table(spark, str(tmp_path), "alert_feed")
    start_foreach_batch(
        feed_df, "append", process_batch, str(tmp_path / "out"), None
    ).awaitTermination()
    assert (
        len(tables_during - tables_before) == 2
        and list_scratch_tables(spark) == tables_before
    )


def test_fifty_scoring_batches_leave_no_scratch_tables(spark, awkward_fleet, tmp_path):
    training_path = str(awkward_fleet / "readings.parquet")
    out_dir = str(tmp_path / "out")
    Deployment.fit(spark, training_path, SMALL_MODEL_OPTIONS).save(
        spark, f"{out_dir}/models"
    )
    for row in make_edge_case_rows()["readings"][:50]:
        append_input_file(tmp_path, "readings", [row])
    tables_before = list_scratch_tables(spark)
    job = score_readings(
        stream_table(spark, str(tmp_path), "readings", files_per_batch=1),
        training_path,
        out_dir,
    )
    assert job.result().count() == 50 and job.query.lastProgress["batchId"] == 49
    assert list_scratch_tables(spark) == tables_before


def test_rejected_uploads_are_recorded(spark, awkward_fleet, tmp_path):
    streams.stream_reading_files(spark, str(awkward_fleet), str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_files/batch_*").filter(
        "reason IS NOT NULL"
    )
    expected_sql = f"SELECT upload_id, file_name, status FROM ({files_sql.VALIDATE_READING_FILES}) WHERE status != 'ok'"
    assert_matches_sql(
        rejected_df.drop("reason", "_batch"), expected_sql, awkward_fleet
    )


def test_late_alert_merges_two_episodes(spark, tmp_path):
    def ingest_and_get_episode_sizes(*new_rows: tuple) -> list[tuple]:
        append_input_file(tmp_path, "alert_feed", list(new_rows))
        return collect_sorted_rows(
            streams.stream_alert_episodes(spark, str(tmp_path), str(tmp_path / "out")),
            "alerts",
        )

    assert ingest_and_get_episode_sizes(
        make_alert_row(0, hour=0),
        make_alert_row(1, hour=12),
        make_alert_row(2, hour=18.001),
    ) == [(1,), (1,), (1,)]
    assert ingest_and_get_episode_sizes(
        make_alert_row(3, hour=6), make_alert_row(0, hour=0)
    ) == [(1,), (3,)]


def test_outbox_deduplicates_messages_across_restarts_ignoring_generated_at(
    spark, tmp_path
):
    def run_outbox_stream(day: int, *new_rows: tuple) -> list[str]:
        append_input_file(tmp_path, "alert_feed", list(new_rows))
        feed_df = stream_table(spark, str(tmp_path), "alert_feed")
        job = write_alerts_to_outbox(
            feed_df,
            str(tmp_path / "out"),
            generated_at=datetime(2025, 3, day),
            interval="1 second",
        )
        job.query.processAllAvailable()
        job.query.stop()
        return [
            message.partition("Triggered by ")[2][:-10]
            for (message,) in collect_sorted_rows(job.read(), "message")
        ]

    first_message = "RF & GBDT model(s). Generated on 2025-03-01"
    assert run_outbox_stream(1, make_alert_row(0, triggered_by="RF,GBDT")) == [
        first_message
    ]
    messages = run_outbox_stream(
        2,
        make_alert_row(0, triggered_by="RF & GBDT"),
        make_alert_row(0, triggered_by="RF"),
    )
    assert messages == [first_message, "RF model(s). Generated on 2025-03-02"]


def test_outbox_requires_turbine_id(spark, awkward_fleet, tmp_path):
    with pytest.raises(ValueError, match="turbine id"):
        write_alerts_to_outbox(
            stream_table(spark, str(awkward_fleet), "alert_feed").drop("turbine_id"),
            str(tmp_path),
        )


def test_streaming_scores_match_batch_scores_from_saved_models(
    spark, awkward_fleet, tmp_path
):
    rows = make_edge_case_rows()["readings"]
    out_dir = tmp_path / "out"

    def ingest_and_score(new_rows: list[tuple], training_path: Path):
        append_input_file(tmp_path, "readings", new_rows)
        stream_df = stream_table(spark, str(tmp_path), "readings")
        return score_readings(
            stream_df, str(training_path), str(out_dir), SMALL_MODEL_OPTIONS
        ).result()

    assert (
        ingest_and_score(rows[:150], awkward_fleet / "readings.parquet").count() == 150
    )
    delete_last_commit(out_dir)
    scores_df = ingest_and_score(rows[150:], tmp_path / "nothing to refit on")
    deployment = Deployment.load(spark, f"{out_dir}/models")
    assert collect_sorted_rows(scores_df) == collect_sorted_rows(
        deployment.score_readings(read_table(spark, str(awkward_fleet), "readings"))
    )
    assert all(
        (None not in row[-4:]) if row.usable else row[-4:] == (None,) * 4
        for row in scores_df.collect()
    )
