"""DuckDB reference SQL for the preparation queries. Seeded sampling is verified with property checks instead."""

from rotorwatch.names import SENSORS
from rotorwatch.queries.inputs_sql import EXAMPLES, areas, count_if, finite_or_null

_VALUES = f"""{EXAMPLES},
sensor_values AS (
    SELECT turbine_id, true_label, usable, unnest({list(SENSORS)}) AS sensor, unnest(features) AS score
    FROM examples)"""

READINGS_IN_DELIVERY_ORDER = """
SELECT row_number() OVER (ORDER BY received_at, source_row) - 1 AS row_index, *
FROM (SELECT row_index AS source_row, turbine_id, read_at, received_at FROM readings)"""

BINARIZE_LABELS = (
    f"WITH {EXAMPLES} SELECT row_index, maintenance_label, true_label FROM examples"
)

_BAD_SENSORS = ", ".join(
    f"if(isfinite({sensor}::DOUBLE), NULL, '{sensor}')" for sensor in SENSORS
)

FEATURE_MATRIX = f"""WITH {EXAMPLES}
SELECT row_index, if(usable, features, NULL) AS features, nullif(concat_ws(',', {_BAD_SENSORS}), '') AS bad_sensors
FROM examples"""

SENSOR_QUALITY_CHECK = f"""WITH {_VALUES}
SELECT turbine_id, sensor, count(*) AS reading_count, {count_if("score IS NULL")} AS null_count,
       {count_if("isnan(score)")} AS nan_count, {count_if("isinf(score)")} AS infinite_count,
       min({finite_or_null("score")}) AS min_value, max({finite_or_null("score")}) AS max_value
FROM sensor_values GROUP BY turbine_id, sensor"""

SENSOR_LABEL_CONTRAST = f"""WITH {_VALUES}, {areas("(FROM sensor_values WHERE isfinite(score))", "sensor")}
SELECT sensor, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives,
       positive_mean, negative_mean, roc_auc
FROM (SELECT unnest({list(SENSORS)}) AS sensor) LEFT JOIN areas USING (sensor)"""

SENSOR_QUANTILE_BINS = f"""WITH {_VALUES},
ranked AS (
    SELECT sensor, score, row_number() OVER (own ORDER BY score) AS place, count(*) OVER own AS n,
           count(DISTINCT score) OVER own AS different
    FROM sensor_values WHERE usable WINDOW own AS (PARTITION BY sensor)),
cuts AS (
    SELECT DISTINCT sensor, score AS cut FROM ranked
    WHERE different <= 256 OR place * 256 // n > (place - 1) * 256 // n)
SELECT cuts.sensor, (row_number() OVER (PARTITION BY cuts.sensor ORDER BY cut) - 1)::INT AS bin_no, cut,
       count(*) AS row_count
FROM ranked ASOF JOIN cuts ON ranked.sensor = cuts.sensor AND score <= cut GROUP BY cuts.sensor, cut"""

_MEANS, _DEVIATIONS = (
    ", ".join(f"{name}(past.{sensor})" for sensor in SENSORS)
    for name in ("avg", "stddev_pop")
)
_CHANGES = ", ".join(f"own.{sensor}::DOUBLE - previous.{sensor}" for sensor in SENSORS)

ROLLING_SENSOR_FEATURES = f"""WITH {EXAMPLES},
kept AS (FROM examples WHERE usable),
windows AS (
    SELECT own.row_index, count(*) AS window_rows, [{_MEANS}] AS means, [{_DEVIATIONS}] AS deviations
    FROM kept AS own JOIN kept AS past ON own.turbine_id IS NOT DISTINCT FROM past.turbine_id
    WHERE own.row_index = past.row_index
       OR own.turbine_id IS NOT NULL AND past.read_at <= own.read_at AND past.read_at > own.read_at - INTERVAL 24 HOUR
    GROUP BY own.row_index),
latest AS (FROM kept QUALIFY row_index = max(row_index) OVER (PARTITION BY turbine_id, read_at))
SELECT own.row_index, own.turbine_id, own.read_at, window_rows, means, deviations,
       if(previous.row_index IS NULL, NULL, [{_CHANGES}]) AS changes,
       (epoch_us(own.read_at) - epoch_us(previous.read_at)) / 3.6e9 AS hours_since_previous
FROM kept AS own JOIN windows USING (row_index)
ASOF LEFT JOIN latest AS previous ON own.turbine_id = previous.turbine_id AND own.read_at > previous.read_at"""

LABEL_COUNTS = f"""WITH {EXAMPLES},
classes AS (
    SELECT true_label, count(row_index) AS loaded, {count_if("usable")} AS kept
    FROM (SELECT unnest([0, 1]) AS true_label) LEFT JOIN examples USING (true_label) GROUP BY true_label),
sizes AS (SELECT *, greatest(sum(kept) OVER (), 1) AS n, (sum(kept) OVER () + 4) // 5 AS t FROM classes),
quotas AS (
    SELECT *, t * kept // n + (row_number() OVER (ORDER BY t * kept % n DESC, true_label) <= leftover)::INT AS test
    FROM (SELECT *, t - sum(t * kept // n) OVER () AS leftover FROM sizes)),
stages AS (SELECT *, kept - test AS train, if(kept > test, max(kept - test) OVER (), 0) AS resampled FROM quotas)
SELECT unnest(['full', 'usable', 'train', 'test', 'resampled']) AS stage, true_label,
       unnest([loaded, kept, train, test, resampled])::BIGINT AS row_count
FROM stages"""

_DISTANCE = " + ".join(
    f"(a.{sensor}::DOUBLE - b.{sensor}) * (a.{sensor}::DOUBLE - b.{sensor})"
    for sensor in SENSORS
)

# Intentionally brute force, to stay independent of the spatial join that it verifies.
MINORITY_NEIGHBORS = f"""WITH {EXAMPLES},
minority AS (
    SELECT * FROM examples
    WHERE usable AND true_label = (SELECT (2 * sum(true_label) <= count(*))::INT FROM examples WHERE usable)),
nearest AS (
    SELECT a.row_index, min({{'distance': sqrt({_DISTANCE}), 'neighbor_row': b.row_index}}, 5) AS pairs
    FROM minority AS a JOIN minority AS b ON a.row_index != b.row_index GROUP BY a.row_index)
SELECT row_index, rank_no, pair.neighbor_row, pair.distance
FROM (SELECT row_index, generate_subscripts(pairs, 1)::INT AS rank_no, unnest(pairs) AS pair FROM nearest)"""

RBF_GAMMA = f"""WITH {_VALUES}
SELECT count(*) // {len(SENSORS)} AS normal_rows, {len(SENSORS)} AS feature_count, var_pop(score) AS pooled_variance,
       if(pooled_variance = 0, 1, 1 / ({len(SENSORS)} * pooled_variance)) AS gamma
FROM sensor_values WHERE usable AND true_label = 0"""
