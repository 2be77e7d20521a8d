"""DuckDB reference SQL for the alerting queries."""

from rotorwatch.queries import inputs_sql as sql
from rotorwatch.queries.inputs_sql import (
    LATEST_ALERTS,
    TOP_LISTS,
    TUNED_TRIGGERS,
    count_if,
    message,
)

MODEL_ALERTS = f"""WITH {TUNED_TRIGGERS}
SELECT model, row_index, score AS predicted_prob, 1 AS predicted_label, true_label, turbine_id
FROM classified JOIN picks USING (model) WHERE score >= threshold"""

UNION_ALERTS = f"WITH {TUNED_TRIGGERS} SELECT * EXCLUDE (read_at) FROM triggers WHERE triggered_by IS NOT NULL"

ALERT_COUNTS = f"""WITH {TUNED_TRIGGERS}
SELECT {count_if("rf_trigger = 1")} AS rf_alerts, {count_if("gbdt_trigger = 1")} AS gbdt_alerts,
       {count_if("triggered_by = 'RF,GBDT'")} AS both_alerts, count(triggered_by) AS union_alerts
FROM triggers"""

SMS_ALERT_EXPORT = f"""
SELECT nullif(turbine_id, '') AS turbine_id, {message("alert_feed.turbine_id", "triggered_by")} AS message
FROM alert_feed"""

RETUNE_AND_NOTIFY = f"""WITH {sql.CLASSIFIER_SCORES}, {sql.probability_sweep()},
{sql.triggers(sql.best_recall_at_precision("probability_sweep", 0.5), "0.05", "'fallback_best_f1'")}
SELECT row_index, turbine_id, rf_policy, gbdt_policy, {message("turbine_id", "triggered_by")} AS message
FROM triggers WHERE triggered_by IS NOT NULL"""

SITE_ALERT_MESSAGES = f"""
SELECT run_id, row_index, turbine_id, site_name, {message("turbine_id", "triggered_by", "site_name")} AS message
FROM (SELECT feed.*, coalesce(nullif(turbines.site_name, ''), 'Wind Farm') AS site_name
      FROM (SELECT * REPLACE (nullif(turbine_id, '') AS turbine_id) FROM alert_feed) AS feed
      LEFT JOIN turbines USING (turbine_id))"""

_DIGEST_MODELS = (
    "concat_ws(',', if(rf_alerts > 0, 'RF', NULL), if(gbdt_alerts > 0, 'GBDT', NULL))"
)

TURBINE_ALERT_DIGEST = f"""WITH {LATEST_ALERTS}
SELECT *, {message("turbine_id", _DIGEST_MODELS)} AS message
FROM (SELECT turbine_id, count(*) AS alerts, {count_if("rf_trigger = 1")} AS rf_alerts,
             {count_if("gbdt_trigger = 1")} AS gbdt_alerts, min(read_at) AS first_read_at, max(read_at) AS last_read_at
      FROM latest WHERE turbine_id != '' GROUP BY turbine_id)"""

ALERT_STORE_UPSERT = f"WITH {LATEST_ALERTS} SELECT * FROM latest"

TOP_ANOMALIES = f"WITH {TOP_LISTS} SELECT top.*, turbine_id FROM top LEFT JOIN classifier_scores USING (row_index)"

TURBINE_ANOMALY_SCORES = f"""WITH {sql.DETECTOR_SCORES}
SELECT model, row_index, turbine_id, detected.true_label, score
FROM detected LEFT JOIN classifier_scores USING (row_index)"""

COMBINED_ANOMALY_SCORES = """
SELECT wide.*, turbine_id, row_number() OVER (ORDER BY iso_score DESC NULLS LAST, row_index) AS rank_no
FROM (SELECT row_index, max(true_label) AS true_label,
             max(score) FILTER (model = 'IsolationForest' AND isfinite(score)) AS iso_score,
             max(score) FILTER (model = 'OneClassSVM' AND isfinite(score)) AS ocsvm_score
      FROM detector_scores GROUP BY row_index) AS wide
LEFT JOIN classifier_scores USING (row_index)"""

INSPECTION_SHORTLIST = f"""WITH {sql.DETECTOR_SCORES},
peaks AS (
    SELECT model, {sql.SITE} AS site_name, read_at::DATE AS read_day, turbine_id, row_index, score AS peak_score
    FROM detected JOIN classifier_scores USING (row_index) LEFT JOIN turbines USING (turbine_id)
    WHERE turbine_id IS NOT NULL AND read_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model, turbine_id, read_day ORDER BY score DESC, row_index) = 1)
SELECT model, site_name, read_day,
       (row_number() OVER crew_day)::INT AS rank_no, turbine_id, row_index, peak_score
FROM peaks WINDOW crew_day AS (PARTITION BY model, site_name, read_day ORDER BY peak_score DESC, row_index)
QUALIFY rank_no <= 3"""

TOP_ANOMALY_SENSOR_TRENDS = f"""WITH {TOP_LISTS},
anomalies AS (
    SELECT model, row_index, unnest(['gear_vibration', 'oil_temp', 'stator_temp']) AS sensor, turbine_id, read_at
    FROM top LEFT JOIN classifier_scores USING (row_index)),
history AS (
    SELECT turbine_id, read_at AS measured_at, unnest(['gear_vibration', 'oil_temp', 'stator_temp']) AS sensor,
           unnest([gear_vibration, oil_temp, stator_temp]) AS value
    FROM readings),
periods AS (
    SELECT anomalies.*, if(measured_at > read_at - INTERVAL 24 HOUR AND measured_at <= read_at, value, NULL) AS recent,
           if(measured_at <= read_at - INTERVAL 24 HOUR, value, NULL) AS earlier
    FROM anomalies LEFT JOIN (FROM history WHERE isfinite(value)) USING (turbine_id, sensor))
SELECT model, row_index, sensor, turbine_id, read_at, count(recent) AS recent_count, avg(recent) AS recent_mean,
       count(earlier) AS earlier_count, avg(earlier) AS earlier_mean
FROM periods GROUP BY ALL"""
