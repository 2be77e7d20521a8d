"""Tests for file readers and writers. All file contents, including malformed ones, are synthetic."""

import csv
import io
import random
import re
from unittest.mock import Mock

import pytest

from rotorwatch import workspace
from rotorwatch.operators.prepare import numeric_features
from rotorwatch.operators.skew import BROADCAST_SETTING
from rotorwatch.plans.ingest import ingest_files
from rotorwatch.plans.notify import export_messages
from rotorwatch.plans.report import report_folders
from rotorwatch.queries import alerting, evaluation
from rotorwatch.sources import files
from rotorwatch.sources.csv_files import CsvFiles
from rotorwatch.sources.csv_text import explode_records, split_files
from rotorwatch.sources.files import read_alerts, write_table
from rotorwatch.sources.folders import read_upload_folder
from rotorwatch.sources.readings import load_readings, read_readings
from tests.support import (
    get_physical_plan,
    read_exported_table,
    collect_sorted_rows,
    settings,
)


def write_file(path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_csv_parser_round_trips_python_csv_output(spark):
    rng = random.Random(1)
    tokens = ["a", "7", " ", ",", '"', '""', "\n", "\r\n", "\\", "é", "✔"]
    file_contents, expected = [], []
    for file_id in range(300):
        num_columns = rng.randint(2, 5)
        rows = [
            [
                "".join(rng.choices(tokens, k=rng.randrange(5)))
                for _ in range(num_columns)
            ]
            for _ in range(4)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        ).writerows(rows)
        file_contents.append((file_id, buffer.getvalue()))
        expected += [
            (file_id, record_no, rows[0], cells)
            for record_no, cells in enumerate(rows[1:])
        ]
    valid_df = split_files(
        spark.createDataFrame(file_contents, "file int, content string")
    ).where("problem IS NULL")
    assert (
        collect_sorted_rows(
            explode_records(valid_df, ["file"], ["header"]),
            "file",
            "record_no",
            "header",
            "cells",
        )
        == expected
    )


def test_read_readings_infers_schema_from_all_rows_and_indexes_in_file_order(
    spark, tmp_path
):
    header = "Turbine_ID,count,oil.temp,gappy,void,junk,on,note,Maintenance_Label\r\n"
    records = '7,1,0.5,NA,,1,TRUE,"two\nlines",1\r\n\r\n8,2,-inf,2,,2,false,x,yes\r\n'
    input_dir = tmp_path / "export [1], March"
    write_file(input_dir / "b.csv", header + "9,3,1e1,3,,1d,true\r\n")
    write_file(input_dir / "a.csv", "\ufeff" + header + records)
    readings_df = read_readings(spark, str(input_dir))
    assert numeric_features(readings_df) == [
        "turbine_id",
        "count",
        "oil.temp",
        "gappy",
        "void",
    ]
    assert collect_sorted_rows(readings_df) == [
        (0, 7, 1, 0.5, None, None, "1", True, "two\nlines", "1"),
        (1, 8, 2, float("-inf"), 2.0, None, "2", False, "x", "yes"),
        (2, 9, 3, 10.0, 3.0, None, "1d", True, None, None),
    ]


def test_unnamed_and_duplicate_columns_get_unique_names(spark, tmp_path):
    path = write_file(
        tmp_path / "odd.csv", ",a,A,Maintenance_Label,Maintenance_Label\n5,6,7,1,0\n"
    )
    (reading,) = read_readings(spark, path).drop("row_index").collect()
    assert reading.asDict() == {
        "unnamed_0": 5,
        "a": 6,
        "A_2": 7,
        "maintenance_label": 1,
        "Maintenance_Label_4": 0,
    }


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_file(tmp_path / "a.csv", "oil_temp,Maintenance_Label\n60,0\n")
    write_file(tmp_path / "b.csv", "Maintenance_Label,oil_temp\n0,60\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_readings(spark, str(tmp_path))


@pytest.mark.parametrize("read", [read_readings, read_alerts])
class TestBothCsvReaders:
    HEADER = "Turbine_ID,Maintenance_Label,note"

    def test_unclosed_quote_raises_error_with_file_name(self, spark, tmp_path, read):
        records = [f"T{n},no," + ('"cut' if n == 10 else "fine") for n in range(1000)]
        write_file(tmp_path / "a.csv", "\n".join([self.HEADER, *records[:10]]))
        write_file(tmp_path / "b.csv", "\n".join([self.HEADER, *records]))
        with pytest.raises(ValueError, match=r"A quote never closes in .*/b\.csv"):
            read(spark, str(tmp_path))

    def test_handles_mixed_line_endings_blank_lines_and_short_records(
        self, spark, tmp_path, read
    ):
        text = f'\ufeff\r\n \n{self.HEADER}\r\nT1,no,5" nut\nT2\r\n  \t\n\nT3,no,"a\r\n\n \r"\r\n{self.HEADER}\nT4,no, '
        assert collect_sorted_rows(
            read(spark, write_file(tmp_path / "odd.csv", text)).drop("row_index")
        ) == [
            ("T1", "no", '5" nut'),
            ("T2", None, None),
            ("T3", "no", "a\r\n\n \r"),
            ("T4", "no", " "),
            tuple(self.HEADER.split(",")),
        ]

    def test_single_line_records_avoid_python_udfs_materialization_and_shuffles(
        self, spark, tmp_path, monkeypatch, read
    ):
        records = [
            f"T{n},no," + ('"two\nlines"' if n % 500 == 0 else "plain")
            for n in range(5000)
        ]
        store_spy = Mock(wraps=workspace._store)
        monkeypatch.setattr(workspace, "_store", store_spy)
        result_df = read(
            spark, write_file(tmp_path / "a.csv", "\n".join([self.HEADER, *records]))
        )
        stored_dfs = [call.args[0] for call in store_spy.call_args_list]
        assert result_df.count() == 5000 and "partitioning" not in get_physical_plan(
            result_df
        )
        assert sum(df.count() for df in stored_dfs) < 100
        assert not any(
            re.search("Arrow|Python|Pandas", get_physical_plan(df))
            for df in [*stored_dfs, result_df]
        )

    def test_single_line_records_are_not_shuffled_when_multiline_records_exceed_broadcast_threshold(
        self, spark, tmp_path, read
    ):
        long_note = "long\n\n" * 2 + "x" * 2000
        records = [
            (f"T{n:03}", "no", "plain" if n % 50 else long_note) for n in range(1000)
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerows([self.HEADER.split(","), *records])
        with settings(
            spark,
            {BROADCAST_SETTING: "20000", "spark.sql.files.maxPartitionBytes": "9000"},
        ):
            df = read(spark, write_file(tmp_path / "a.csv", buffer.getvalue()))
        assert collect_sorted_rows(df) == (
            [(n, *row) for n, row in enumerate(records)]
            if read is read_readings
            else records
        )
        assert (
            "SortMergeJoin LeftOuter" not in get_physical_plan(df)
            and "shufflepartitionid" not in get_physical_plan(df).lower()
        )

    def test_reads_multiple_files_and_splits_without_broadcast(
        self, spark, as_if_large, tmp_path, read
    ):
        header = 'Turbine_ID,Maintenance_Label,"no\nte"'
        notes = ["x", 'a\n\n1,2,3,4,5\n"', "y", "z"]
        records = [(f"T{n:03}", "no", notes[n % 4]) for n in range(90)]
        for file_id, (start, end) in enumerate([(0, 7), (7, 7), (7, 70), (70, 90)]):
            buffer = io.StringIO()
            csv.writer(buffer, lineterminator="\n\n").writerows(records[start:end])
            write_file(tmp_path / f"{file_id}.csv", f"\n{header}\n{buffer.getvalue()}")
        with settings(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": "70",
                "spark.sql.files.maxPartitionNum": "4",
            },
        ):
            df = read(spark, str(tmp_path))
        assert collect_sorted_rows(df) == (
            [(n, *row) for n, row in enumerate(records)]
            if read is read_readings
            else records
        )

    def test_rejects_multiline_record_with_too_many_fields(self, spark, tmp_path, read):
        with pytest.raises(ValueError, match="more fields than the header"):
            read(
                spark,
                write_file(
                    tmp_path / "wide.csv", f'{self.HEADER}\nT1,"n\no",fine,extra\n'
                ),
            )

    def test_multiline_field_parsing_is_independent_of_split_size(
        self, spark, tmp_path, read
    ):
        rng, buffer = random.Random(2), io.StringIO()
        tokens = ["a", ",", '"', ',"', "\n", "\r\n", "\n\n", "T9,no,é\n"]
        notes = [
            "".join(rng.choices(tokens, k=rng.choice([1, 2, 9, 300])))
            for _ in range(200)
        ]
        records = [(f"T{n:03}", "no", note) for n, note in enumerate(notes)]
        csv.writer(buffer).writerows([self.HEADER.split(","), *records])
        path = write_file(tmp_path / "large.csv", buffer.getvalue())
        for split_bytes in ("200", "1g"):
            split_conf = {
                "spark.sql.files.maxPartitionBytes": split_bytes,
                "spark.sql.files.maxPartitionNum": "9",
            }
            with settings(spark, split_conf):
                assert (CsvFiles(spark, path)._lines.rdd.getNumPartitions() > 5) == (
                    split_bytes == "200"
                )
                df = read(spark, path)
            indexed_records = [(n, *row) for n, row in enumerate(records)]
            assert collect_sorted_rows(df) == (
                indexed_records if read is read_readings else records
            )


def test_alert_type_mismatch_raises_only_when_column_is_used(spark, tmp_path):
    alerts_path = write_file(
        tmp_path / "alerts.csv", "Turbine_ID,prob_rf,rf_policy\nT1,high\n"
    )
    assert export_messages(spark, alerts_path, str(tmp_path)).messages == 1
    with pytest.raises(Exception, match="prob_rf must be of type double"):
        read_alerts(spark, alerts_path).collect()


@pytest.mark.parametrize("identity", ["id % 9", "nullif(id, 3)"])
def test_rejects_duplicate_or_null_row_index_for_all_input_types(
    spark, tmp_path, identity
):
    df = spark.range(10).selectExpr(
        f"{identity} AS row_index", "1 AS Maintenance_Label"
    )
    for source in (
        df,
        *(
            write_table(df, str(tmp_path), "readings", file_format)
            for file_format in ("csv", "parquet")
        ),
    ):
        with pytest.raises(ValueError, match="row_index must be unique and never null"):
            load_readings(spark, source)


def test_assigning_upload_ids_does_not_shuffle_file_contents(spark, tmp_path):
    write_file(tmp_path / "a.csv", "Maintenance_Label\n1\n")
    exchange_inputs = re.findall(
        r"Exchange\nInput.*",
        get_physical_plan(read_upload_folder(spark, str(tmp_path))),
    )
    assert exchange_inputs and not any(
        "content" in columns for columns in exchange_inputs
    )


def test_adds_missing_row_index_to_parquet_readings(spark, tmp_path):
    df = spark.range(0, 50, numPartitions=4).selectExpr(
        "id AS n", "1 AS Maintenance_Label"
    )
    df.write.parquet(str(tmp_path / "table"))
    assert collect_sorted_rows(
        read_readings(spark, str(tmp_path / "table")), "row_index", "n"
    ) == [(n, n) for n in range(50)]


def test_read_readings_rejects_missing_or_invalid_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No readings"):
        read_readings(spark, str(tmp_path / "absent.csv"))
    unlabelled_path = write_file(tmp_path / "unlabelled.csv", "oil_temp\n1\n")
    for path in (unlabelled_path, write_file(tmp_path / "empty.csv", "")):
        with pytest.raises(ValueError, match="no Maintenance_Label column"):
            read_readings(spark, path)
    assert collect_sorted_rows(
        read_readings(spark, unlabelled_path, labelled=False)
    ) == [(0, 1)]
    with pytest.raises(ValueError, match="more fields than the header"):
        read_readings(
            spark,
            write_file(tmp_path / "ragged.csv", "a,Maintenance_Label\n1,0\n1,0,9\n"),
        )


def test_write_table_overwrites_only_the_target_table(spark, tmp_path):
    unrelated_path = write_file(tmp_path / "notes.txt", "keep")
    write_table(
        spark.range(0, 100, numPartitions=6).selectExpr("id AS turbine_id"),
        str(tmp_path),
        "alerts",
    )
    path = write_table(
        spark.range(2).selectExpr("id AS turbine_id"), str(tmp_path), "alerts"
    )
    assert read_exported_table(tmp_path, "alerts").to_dict("list") == {
        "Turbine_ID": ["0", "1"]
    }
    assert (
        collect_sorted_rows(read_alerts(spark, path)) == [("0",), ("1",)]
        and (tmp_path / unrelated_path).read_text() == "keep"
    )


@pytest.mark.parametrize("foreign", ["alerts.csv", "alerts.csv/thesis.txt"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, foreign):
    write_file(tmp_path / foreign, "keep")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path), "alerts")
    assert (tmp_path / foreign).read_text() == "keep"


def test_exports_messages_from_plain_csv_file(spark, tmp_path):
    alerts_path = write_file(
        tmp_path / "alerts.csv", "prob_rf,Turbine_ID\n0.9,007\n0.8,\n0.7,007\n"
    )
    assert export_messages(spark, alerts_path, str(tmp_path), "Ridge").messages == 3
    exported = read_exported_table(tmp_path, "sms_alert_recipients")
    assert list(exported.columns) == ["Turbine_ID", "Message"] and list(
        exported.Turbine_ID
    ) == ["007", "", "007"]
    assert (
        "Turbine 007 at Ridge requires inspection. Triggered by model model(s)."
        in exported.Message[0]
    )
    assert (
        "Turbine nan at" in exported.Message[1]
        and exported.Message.str[-20:].nunique() == 1
    )


def test_message_export_limits_rows_per_part_file_and_round_trips_as_csv(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "CSV_PART_ROWS", 4)
    ids = [
        None,
        " padded ",
        "a,b",
        '"',
        'say "hi"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "end\r",
        "back\\",
        "#1",
        "NA",
        "Süd",
    ]
    alerts_path = str(tmp_path / "alerts.parquet")
    spark.createDataFrame(
        [(turbine_id,) for turbine_id in ids], "turbine_id string"
    ).coalesce(1).write.parquet(alerts_path)
    export_result = export_messages(spark, alerts_path, str(tmp_path))
    messages_df = export_result.read(spark)
    assert len(messages_df.inputFiles()) == 4 and "Exchange" not in get_physical_plan(
        messages_df
    )
    assert sorted(
        (row.turbine_id for row in messages_df.collect()), key=repr
    ) == sorted(ids, key=repr)
    assert set(map(tuple, messages_df.collect())) == set(
        map(tuple, files.read_csv(spark, export_result.path).collect())
    )


def test_empty_alerts_produce_empty_message_file(spark, tmp_path):
    alerts_path = write_table(
        spark.range(0).selectExpr("id AS turbine_id"), str(tmp_path), "alerts"
    )
    assert export_messages(spark, alerts_path, str(tmp_path)).messages == 0
    assert read_exported_table(tmp_path, "sms_alert_recipients").empty


def test_export_messages_requires_input_file_and_turbine_id_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No alerts"):
        export_messages(spark, str(tmp_path / "absent"), str(tmp_path))
    for text in ("row_index\n1\n", ""):
        with pytest.raises(ValueError, match="no Turbine_ID column"):
            export_messages(
                spark, write_file(tmp_path / "alerts.csv", text), str(tmp_path)
            )


def test_site_alert_messages_are_partitioned_by_site(spark, awkward_fleet, tmp_path):
    messages = alerting.site_alert_messages(
        spark, str(awkward_fleet), str(tmp_path)
    ).toPandas()
    partition_dirs = list((tmp_path / "site_alert_recipients.csv").glob("site=*"))
    assert len(partition_dirs) == messages.site_name.nunique() == 4
    assert sorted(
        read_exported_table(tmp_path, "site_alert_recipients").Message
    ) == sorted(messages.message)


def test_ingest_loads_valid_uploads_and_reports_rejected_files(spark, tmp_path):
    uploads = {
        "a 1+1%.csv": "oil_temp,Turbine_ID,Maintenance_Label\n1,T1,0\n2,T2,2\n",
        "b.csv": "",
        "c.csv": "Turbine_ID\nT3\n",
        "d.csv": 'Maintenance_Label\n"1\n',
        "e.CSV": "Maintenance_Label,oil_temp\n1,junk\n",
        "f.txt": "Maintenance_Label\n1\n",
    }
    for name, text in uploads.items():
        write_file(tmp_path / "inbox" / name, text)
    ingested_df = ingest_files(
        spark, str(tmp_path / "inbox"), str(tmp_path), ["oil_temp"]
    )
    assert collect_sorted_rows(ingested_df) == [
        (0, 0, 0, "T1", 0, 1.0),
        (1, 0, 1, "T2", 1, 2.0),
        (2, 4, 0, None, 1, None),
    ]
    assert dict(
        read_exported_table(tmp_path, "rejected_files")[
            ["file_name", "reason"]
        ].to_numpy()
    ) == {
        "b.csv": "the file is empty",
        "c.csv": "no column is named Maintenance_Label",
        "d.csv": "a quote never closes",
    }
    with pytest.raises(FileNotFoundError):
        ingest_files(spark, str(tmp_path / "absent"), str(tmp_path))


def test_report_skips_missing_and_malformed_inputs(spark, tmp_path, caplog):
    results_dir = tmp_path / "results"
    output_dir = tmp_path / "report"
    write_file(
        results_dir / "anomaly_results_nb.csv",
        "model,f1,rows\nIsolationForest,0.12345,7\n",
    )
    write_file(results_dir / "top_thresholds_anomaly.csv", 'model\n"never closed')
    write_file(
        results_dir / "top_anomalies_OneClassSVM.csv",
        "score,Turbine_ID\n" + "0.123456,T1\n" * 50,
    )
    report_folders(
        spark, str(tmp_path / "absent"), str(results_dir), str(output_dir), digits=3
    )
    assert "no supervised results" in caplog.text
    assert read_exported_table(
        output_dir, "report_anomaly_results"
    ).to_numpy().tolist() == [["IsolationForest", "0.123", "7"]]
    assert (
        read_exported_table(output_dir, "report_top_anomalies_OneClassSVM")
        .to_numpy()
        .tolist()
        == [["0.123456", "T1"]] * 20
    )
    assert read_exported_table(output_dir, "report_top_thresholds_anomaly").empty
    assert read_exported_table(output_dir, "report_results_balanced_thresholds").empty

    write_file(results_dir / "anomaly_results.csv", "")
    report_folders(spark, str(results_dir), str(results_dir), str(output_dir))
    assert read_exported_table(output_dir, "report_anomaly_results").empty


def test_queries_write_tables_in_rank_order(
    spark, as_if_large, awkward_fleet, tmp_path
):
    results_df = evaluation.supervised_results(spark, str(awkward_fleet), str(tmp_path))
    expected_names = [
        name for _, name in collect_sorted_rows(results_df, "rank_no", "result_name")
    ]
    assert (
        list(read_exported_table(tmp_path, "results_balanced_thresholds").model)
        == expected_names
    )
    scores_df = alerting.combined_anomaly_scores(
        spark, str(awkward_fleet), str(tmp_path)
    )
    expected_indices = [
        str(row_index)
        for _, row_index in collect_sorted_rows(scores_df, "rank_no", "row_index")
    ]
    assert len(list((tmp_path / "anomaly_scores_test.csv").glob("part-*"))) > 1
    assert (
        list(read_exported_table(tmp_path, "anomaly_scores_test").row_index)
        == expected_indices
    )
