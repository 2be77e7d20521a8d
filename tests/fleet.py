"""Small synthetic fleet datasets for tests, covering the edge cases that the table contracts allow."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rotorwatch.names import SENSORS
from rotorwatch.operators.reports import SECTIONS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}
_ARROW_TYPES |= {"time": pa.timestamp("us"), "boolean": pa.bool_()}
_SENSOR_COLUMNS = ", ".join(
    f"{name} {'double' if n < 16 else 'bigint'}" for n, name in enumerate(SENSORS)
)

SCHEMAS = {
    "readings": f"row_index bigint, turbine_id string, read_at time, received_at time, {_SENSOR_COLUMNS}, "
    "curtailed boolean, note string, maintenance_label string",
    "csv_uploads": "upload_id bigint, file_name string, content string",
    "classifier_scores": "row_index bigint, turbine_id string, read_at time, true_label int, prob_rf double, "
    "prob_gbdt double",
    "detector_scores": "row_index bigint, model string, score double, true_label int",
    "alert_feed": "run_id bigint, row_index bigint, true_label int, prob_rf double, prob_gbdt double, rf_trigger int, "
    "gbdt_trigger int, turbine_id string, triggered_by string, rf_threshold_used double, gbdt_threshold_used double, "
    "rf_policy string, gbdt_policy string, read_at time, exported_at time",
    "result_files": "run_id bigint, file_name string, content string",
    "turbines": "turbine_id string, site_name string",
    "inspections": "inspection_id bigint, turbine_id string, inspected_at time, fault_found boolean",
    "policy_changes": "change_id bigint, model string, effective_at time, threshold double, policy string",
}

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
SITES = ['Big, "North"', "風丘/1", "風谷/1", None, "Wind Farm", ""]
TURBINE_IDS = ["T0"] * 5 + [
    "T1",
    "T2",
    "T3",
    "T4",
    "T5",
    "t1",
    " T1",
    "",
    "NA",
    "unlisted",
    None,
]
LABELS = ["0"] * 30 + ["1", "2", ".5", " 1", "+1", "1e0", "1.", "inf"]
LABELS += ["-inf", "-1", "NaN", "1d", "0x1", "１", "", None]
EDGE_CASE_TEXTS = [
    "RF",
    "GBDT",
    "RF,GBDT",
    " padded ",
    '"',
    '""',
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "end\r",
]
EDGE_CASE_TEXTS += [
    "back\\slash\\",
    '\\"',
    "#hash",
    "null",
    "NA",
    "100%s",
    "点検 ✔",
    " ",
    "\t",
    "\n",
    "",
    None,
]

# Deliberately malformed or unusual CSV files.
EDGE_CASE_FILES = [
    None,
    "",
    " \r\n\n",
    "\ufeff",
    "Maintenance_Label",
    'Maintenance_Label\n1\n\n0\n""\n',
    '\ufeff"Turbine_ID",oil_temp,Maintenance_Label\r\n7,1.5,1\r\n\r\n8,NA,0',
    "\n\nTurbine_ID,Maintenance_Label,oil_temp,oil_temp,Maintenance_Label\nNA,2,1,9,0\n T1 ,yes,inf\nT2\n,,\n",
    'note,Maintenance_Label,humidity\n"a,\n\n""b""\r\n",1," 5 "\n5" pipe,1d,1e999\n"x"y,"1,0",-.5\n',
    'Maintenance_Label,note\n1,"never closed\n0,fine\n',
    'Maintenance_Label,note\n1,"doubled, not closed""',
    "Maintenance_Label,note\n1,a\n0,b,\n",
    "maintenance_label,Maintenance_Label ,turbine_id\n1,1,T1\n",
    "Turbine_ID;Maintenance_Label\nT1;1\n",
    "big,edge,flag,loose,void,,Maintenance_Label\n9223372036854775808,-9223372036854775808,TRUE,true,,1,+1\n"
    "1, 9223372036854775807 ,false,NA,,2,01\n",
    'Maintenance_Label,note\n1,"' + 'long "" text,\n' * 20_000 + '"\n',
    "Turbine_ID,grid_hz,Maintenance_Label\n"
    + "".join(f"T{n},{n / 7},{n % 3}\n" for n in range(2500)),
]
EDGE_CASE_RESULTS = [
    None,
    "",
    "model,f1,pr_auc\n",
    "model,f1,roc_auc,pr_auc\nA,0.00015,0.5,0.25\nB,0.00025,,0.25\nC,0.00025,x,-0.12345\n",
    "pr_auc,f1\nNaN,junk\ninf,1e-3\n1e305\n",
    'model,f1,pr_auc\r\n"A,""1""",NA,\r\nNone,2,2\r\n',
    "model,f1\nA,1,too many\n",
    'model,f1\n"open,1\n',
    "row_index,score\n" + "".join(f"{n},{1 / (n + 3)}\n" for n in range(25)),
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> Path:
    """Write every fleet table as Parquet. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return data_dir


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_spark_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), SCHEMAS[name].replace(" time", " timestamp_ntz")
    )


def make_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows with nulls, duplicates, skew towards one turbine, and tied or boundary scores and timestamps."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp(null_rate: float = 0.05) -> datetime | None:
        base_time = datetime(2025, 3, 4, 2, 30) + timedelta(hours=6 * rng.randrange(28))
        return (
            None
            if rng.random() < null_rate
            else base_time + timedelta(microseconds=choice([0, 0, 0, 1, -1]))
        )

    def maybe_corrupt(value: float, rate: float = 0.06) -> float | None:
        return choice(NON_FINITE_VALUES) if rng.random() < rate else value

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def make_sensor_values() -> list:
        if rng.random() < 0.33:
            return [1.0] * 16 + [1, 1]
        values = [maybe_corrupt(choice([-0.0, 0.0, 1.0, 2.5]), 0.01) for _ in range(15)]
        return [*values, 50.0, choice([0, 1, 2] * 9 + [None]), choice([0, 1])]

    def make_reading(row: int) -> tuple:
        metadata = (
            7 * row - 20,
            choice(TURBINE_IDS),
            random_timestamp(),
            datetime(2025, 3, 12, row % 3),
        )
        return (
            *metadata,
            *make_sensor_values(),
            choice([True, False]),
            choice(EDGE_CASE_TEXTS),
            choice(LABELS),
        )

    def make_classifier_scores(row: int) -> tuple:
        prob_rf = maybe_corrupt(min(20, rng.randrange(14) + 7 * labels[row]) / 20)
        return (
            3 * row - 5,
            choice(TURBINE_IDS),
            random_timestamp(),
            labels[row],
            prob_rf,
            maybe_corrupt(rng.random()),
        )

    def make_alert(run_id: int, row: int, export_day: int) -> tuple:
        label_and_probs = [
            choice([0, 1, None]),
            maybe_corrupt(rng.random()),
            choice([5e-324, 1e300, -0.0, 0.1 + 0.2]),
        ]
        triggers = [choice([0, 1, 2, None]), choice([0, 0, 1, None])]
        thresholds = [0.45, maybe_corrupt(0.5)]
        texts = rng.choices(EDGE_CASE_TEXTS, k=3)
        exported_at = datetime(2025, 3, 9, 2, 30) + timedelta(
            days=export_day, microseconds=row
        )
        return (
            run_id,
            row,
            *label_and_probs,
            *triggers,
            choice(TURBINE_IDS),
            texts[0],
            *thresholds,
            *texts[1:],
            random_timestamp(),
            exported_at,
        )

    labels = [int(rng.random() < 0.25) for _ in range(420)]
    detectors = {
        "IsolationForest": lambda: round(rng.random(), 1),
        "OneClassSVM": lambda: round(rng.gauss(0, 3), 1),
    }
    file_names = [name for section in SECTIONS for name in section.file_names] + [
        "top_thresholds_anomaly_nb.csv"
    ]
    models = ["RandomForest"] * 4 + ["GBDT"] * 4 + ["gbdt"]
    policy_changes = [
        (
            n,
            choice(models),
            random_timestamp(0.1),
            maybe_corrupt(choice([0.3, 0.5, 0.7]), 0.2),
            choice(EDGE_CASE_TEXTS),
        )
        for n in range(40)
    ]
    return {
        "readings": [make_reading(row) for row in range(400)],
        "csv_uploads": [
            (11 * n - 30, "same.csv", text)
            for n, text in enumerate(EDGE_CASE_FILES + EDGE_CASE_FILES[6:9])
        ][::-1],
        "classifier_scores": [make_classifier_scores(row) for row in range(400)],
        "detector_scores": with_duplicates(
            [
                (
                    3 * row - 5,
                    model,
                    maybe_corrupt(sample_score() + labels[row] / 2),
                    labels[row],
                )
                for row in range(10, 420)
                for model, sample_score in detectors.items()
                if rng.random() < 0.95
            ]
        ),
        "alert_feed": with_duplicates(
            [
                make_alert(run_id, row, export_day)
                for run_id in range(3)
                for row in range(40)
                for export_day in rng.sample(range(5), choice([1, 1, 3]))
            ]
        ),
        "result_files": [
            *(
                (run_id, name, choice(EDGE_CASE_RESULTS))
                for run_id in range(25)
                for name in file_names
                if rng.random() < 0.6
            ),
            (99, "notes.txt", "unrelated"),
        ],
        "turbines": [(f"T{n}", site) for n, site in enumerate(SITES)],
        "inspections": with_duplicates(
            [
                (
                    n,
                    choice(TURBINE_IDS),
                    random_timestamp(),
                    choice([True, True, False, None]),
                )
                for n in range(90)
            ]
        ),
        "policy_changes": with_duplicates(
            [*policy_changes, (50, "GBDT", datetime(2025, 3, 10, 6), 0.9, "replaced")]
        ),
    }


def write_edge_case_fleet(data_dir: Path) -> Path:
    return write_tables(data_dir, **make_edge_case_rows())


def write_degenerate_fleet(data_dir: Path) -> Path:
    """Write score tables with constant or non-finite scores and no positive labels. All other tables are empty."""
    start_date = datetime(2025, 3, 1)
    return write_tables(
        data_dir,
        classifier_scores=[
            (
                n,
                "T1",
                start_date + timedelta(days=n // 2),
                0,
                0.3,
                NON_FINITE_VALUES[n % 4],
            )
            for n in range(6)
        ],
        detector_scores=[(n, "IsolationForest", 0.3, 0) for n in range(3)]
        + [(0, "OneClassSVM", math.nan, 0)],
    )
