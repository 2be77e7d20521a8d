"""Convert raw readings to examples, each with a binary label and a numeric feature vector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, NumericType

from rotorwatch.functions.numbers import flag, quoted
from rotorwatch.functions.text import needs_maintenance
from rotorwatch.operators.ordered import number_rows, with_position

LABEL = "maintenance_label"
NON_FEATURE_COLUMNS = ("row_index", "upload_id", "record_no", "true_label", LABEL)

# Equivalent predicates for valid model input. On a materialized table, the second avoids reading the feature vectors.
USABLE = "features IS NOT NULL"
STORED_USABLE = "bad_sensors IS NULL"

_FINITE = "abs({}) < double('infinity')"


def existing_columns(df: DataFrame, *names: str) -> list[str]:
    """Return the ``names`` present in ``df``, for selecting optional columns such as the turbine ID."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def with_row_index(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Add a stable 0-based ``row_index``, ordered by a unique ``key`` if given and by input order otherwise.

    An existing ``row_index`` is preserved. Raises ``ValueError`` if it has nulls or duplicates (e.g. after a union of
    two exports), because the dataset split and all random sampling use it to identify rows.
    """
    if "row_index" not in df.columns:
        return (
            with_position(df, key, "row_index") if key else number_rows(df, "row_index")
        )
    if (
        isinstance(df.schema["row_index"].dataType, IntegralType)
        and _find_duplicate_index_ranges(df).isEmpty()
    ):
        return df
    violation = (
        df.groupBy("row_index").count().filter("count > 1 OR row_index IS NULL").first()
    )
    if violation:
        raise ValueError(
            f"row_index must be unique and never null, but {violation.row_index} occurs {violation['count']} time(s). "
            "Drop the column to have the rows numbered."
        )
    return df


def _find_duplicate_index_ranges(df: DataFrame) -> DataFrame:
    """Return the buckets of 64 consecutive ``row_index`` values that have more rows than distinct values.

    Each bucket is a 64-bit bitmap, so adjacent rows share a single entry in memory and in the shuffle.
    """
    buckets = df.groupBy(F.shiftright("row_index", 6)).agg(
        F.count("*").alias("row_count"),
        F.expr("bit_count(bit_or(shiftleft(1L, int(row_index & 63)))) AS different"),
    )
    return buckets.filter("row_count > coalesce(different, 0)")


def binarize_label(readings: DataFrame, label: str = LABEL) -> DataFrame:
    """Add ``true_label``: 1 where the raw label is a positive number and 0 otherwise, including malformed values."""
    if label not in readings.columns:
        raise ValueError(
            f"The readings have no {label} column; they have: {', '.join(readings.columns)}"
        )
    raw_label = F.col(quoted(label))
    if isinstance(readings.schema[label].dataType, (NumericType, BooleanType)):
        return readings.withColumn(
            "true_label", flag(F.nanvl(raw_label.cast("double"), F.lit(0.0)) > 0)
        )
    return readings.withColumn(
        "true_label", needs_maintenance(raw_label.cast("string"))
    )


def numeric_features(readings: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, omitting row identifiers, labels and ``exclude``."""
    excluded_cols = {*NON_FEATURE_COLUMNS, *exclude}
    feature_cols = [
        field.name
        for field in readings.schema
        if isinstance(field.dataType, NumericType)
    ]
    feature_cols = [name for name in feature_cols if name not in excluded_cols]
    if not feature_cols:
        raise ValueError("The readings have no numeric column to use as a feature.")
    return feature_cols


def with_features(readings: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Add ``features`` (unscaled sensor values) and ``bad_sensors`` (names of sensors without a finite value).

    Exactly one of the two is null: a reading with a null, NaN or infinite sensor value is not valid model input.
    """
    value_exprs = [f"double({quoted(name)})" for name in sensors]
    finite_checks = [_FINITE.format(value) for value in value_exprs]
    is_usable = F.expr(f"coalesce({' AND '.join(finite_checks)}, false)")
    finite_flags = F.expr(f"array({', '.join(finite_checks)})")
    bad_sensors = F.zip_with(
        finite_flags,
        F.lit(list(sensors)),
        lambda is_finite, name: F.when(is_finite, None).otherwise(name),
    )
    return readings.withColumns(
        {
            "features": F.when(is_usable, F.expr(f"array({', '.join(value_exprs)})")),
            "bad_sensors": F.when(~is_usable, F.array_join(bad_sensors, ",")),
        }
    )


def to_examples(readings: DataFrame, sensors: Sequence[str] | None = None) -> DataFrame:
    """Convert each reading to ``row_index, [turbine_id], [true_label], features, bad_sensors``."""
    sensors = sensors or numeric_features(readings)
    if label_cols := existing_columns(readings, LABEL, "true_label"):
        readings = binarize_label(readings, label_cols[0])
    passthrough_cols = existing_columns(
        readings, "row_index", "turbine_id", "true_label"
    )
    return with_features(readings, sensors).select(
        *passthrough_cols, "features", "bad_sensors"
    )


def usable_rows(examples: DataFrame) -> DataFrame:
    """Return the examples that have a valid feature vector."""
    return examples.filter(USABLE).drop("bad_sensors")


def materialize_usable_rows(examples: DataFrame) -> DataFrame:
    """Like :func:`usable_rows`, for materialized :func:`to_examples` output: key and label scans skip ``features``."""
    return examples.filter(STORED_USABLE).drop("bad_sensors")


def unusable_rows(examples: DataFrame) -> DataFrame:
    """Return the rejected examples, with the names of the sensors that failed validation."""
    return examples.filter("bad_sensors IS NOT NULL").drop("features")


def normal_rows(examples: DataFrame) -> DataFrame:
    """Return the examples that need no maintenance, which are used to train anomaly detectors."""
    return examples.filter("true_label = 0")


def label_counts(examples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``negatives`` and ``positives`` in each ``by`` group."""
    return examples.groupBy(*by).agg(
        F.expr("count_if(true_label = 0) AS negatives"),
        F.expr("count_if(true_label = 1) AS positives"),
    )


def sensor_values(
    readings: DataFrame, sensors: Sequence[str], id_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Unpivot readings to one row per finite sensor value, with ``id_cols``, ``sensor`` and ``value_col``."""
    values = F.expr(
        f"array({', '.join(f'double({quoted(sensor)})' for sensor in sensors)})"
    )
    unpivoted = readings.select(
        *id_cols, F.posexplode(values).alias("_sensor", value_col)
    ).filter(_FINITE.format(value_col))
    return unpivoted.select(
        *id_cols, F.lit(list(sensors))[F.col("_sensor")].alias("sensor"), value_col
    )


def sensor_quality(
    readings: DataFrame, sensors: Sequence[str], by: str = "turbine_id"
) -> DataFrame:
    """Profile each turbine and sensor: null, NaN and infinite counts, plus the min and max of the finite values.

    All sensors are aggregated in wide format and then unpivoted, so the shuffle holds only one row per
    turbine and task.
    """
    profile_template = """named_struct(
        'null_count', count(1) - count({value}),
        'nan_count', count_if(isnan({value})),
        'infinite_count', count_if(abs({value}) = double('infinity')),
        'min_value', min(if({finite}, {value}, NULL)),
        'max_value', max(if({finite}, {value}, NULL)))"""
    value_exprs = [f"double({quoted(name)})" for name in sensors]
    profiles_sql = ", ".join(
        profile_template.format(value=value, finite=_FINITE.format(value))
        for value in value_exprs
    )
    aggregated = readings.groupBy(by).agg(
        F.count("*").alias("reading_count"),
        F.expr(f"array({profiles_sql}) AS profiles"),
    )
    sensor_profiles = F.explode(
        F.map_from_arrays(F.lit(list(sensors)), "profiles")
    ).alias("sensor", "profile")
    return aggregated.select(by, "reading_count", sensor_profiles).select(
        by, "sensor", "reading_count", "profile.*"
    )
