"""DuckDB reference SQL for the production monitoring queries."""

from rotorwatch.names import SENSORS
from rotorwatch.queries import inputs_sql as sql
from rotorwatch.queries.files_sql import UPLOADED_VALUES
from rotorwatch.queries.inputs_sql import (
    CLASSIFIER_SCORES,
    DETECTOR_SCORES,
    POLICY_ENTRIES,
    SITE,
    TUNED_TRIGGERS,
    areas,
    best_f1,
)

SITE_ALERT_THRESHOLDS = f"""WITH {CLASSIFIER_SCORES},
placed AS (SELECT classified.*, {SITE} AS site_name FROM classified LEFT JOIN turbines USING (turbine_id)),
{sql.probability_sweep("placed", "site_name, model")}
SELECT site_name, model, threshold, policy, tp + fp + fn + tn AS row_count, tp + fp AS alerts, "precision", recall, f1
FROM {sql.best_recall_at_precision("probability_sweep", 0.5, "site_name, model")}"""

SITE_MODEL_RANKING = f"""WITH {sql.ALL_SCORES},
placed AS (
    SELECT scored.*, {SITE} AS site_name
    FROM scored LEFT JOIN classifier_scores USING (row_index) LEFT JOIN turbines USING (turbine_id)),
{areas("placed", "site_name, model")}
SELECT site_name, model, row_count, positives, roc_auc, pr_auc,
       (row_number() OVER (PARTITION BY site_name ORDER BY round(pr_auc, 9) DESC, model))::INT AS rank_no
FROM areas"""

_DATED = f"{CLASSIFIER_SCORES}, dated AS (SELECT *, read_at::DATE AS read_day FROM classified WHERE read_at IS NOT NULL)"

DAILY_MODEL_QUALITY = f"""WITH {_DATED}, {areas("dated", "model, read_day")}
SELECT model, read_day, row_count, positives, mean_score, roc_auc, pr_auc FROM areas"""

THRESHOLD_BACKTEST = f"""WITH {_DATED},
history AS (
    SELECT days.*, score, true_label
    FROM (SELECT DISTINCT model, read_day FROM dated) AS days
    JOIN dated ON dated.model = days.model AND dated.read_day < days.read_day),
{sql.probability_sweep("history", "model, read_day")},
tuned AS (
    SELECT model, read_day, threshold, tp + fp + fn + tn AS tuning_rows
    FROM {best_f1("probability_sweep", "model, read_day")})
SELECT * EXCLUDE (accuracy) FROM (
    SELECT *, {sql.METRIC_EXPRESSIONS}
    FROM (SELECT tuned.*, {sql.CONFUSION_COUNTS} FROM tuned JOIN dated USING (model, read_day) GROUP BY ALL))"""

DETECTOR_CLASSIFIER_OVERLAP = f"""WITH {TUNED_TRIGGERS}, {DETECTOR_SCORES}, {sql.SCORE_SWEEP},
fired AS (SELECT model, row_index FROM detected JOIN {best_f1("score_sweep")} USING (model) WHERE score >= threshold),
flags AS (
    SELECT rf_trigger, gbdt_trigger, true_label,
           (row_index IN (SELECT row_index FROM fired WHERE model = 'IsolationForest'))::INT AS iso_trigger,
           (row_index IN (SELECT row_index FROM fired WHERE model = 'OneClassSVM'))::INT AS ocsvm_trigger
    FROM triggers)
SELECT * EXCLUDE (true_label), count(*) AS row_count, {sql.count_if("true_label = 1")} AS positives
FROM flags GROUP BY ALL"""

ALERT_INSPECTION_OUTCOMES = f"""WITH {sql.LATEST_ALERTS}
SELECT run_id, row_index, latest.turbine_id, read_at, inspection_id, inspected_at,
       CASE WHEN inspection_id IS NULL THEN 'uninspected' WHEN fault_found IS NULL THEN 'undecided'
            WHEN fault_found THEN 'confirmed' ELSE 'false_alarm' END AS outcome
FROM latest LEFT JOIN inspections
  ON inspections.turbine_id = latest.turbine_id AND inspected_at BETWEEN read_at AND read_at + INTERVAL 72 HOUR
QUALIFY row_number() OVER (PARTITION BY run_id, row_index ORDER BY inspected_at, inspection_id) = 1"""

PROBABILITY_CALIBRATION = f"""WITH {CLASSIFIER_SCORES}
SELECT model, band_start, count(*) AS row_count, avg(score) AS mean_probability, avg(true_label) AS positive_share
FROM classified JOIN (SELECT band / 10 AS band_start, band FROM range(10) AS bands(band))
  ON score >= band_start AND (score < (band + 1) / 10 OR band = 9)
GROUP BY model, band_start"""

UPLOAD_SENSOR_DRIFT = f"""WITH {sql.EXAMPLES},
sides AS (
    SELECT unnest({list(SENSORS)}) AS sensor, unnest(features) AS baseline, NULL AS recent FROM examples
    UNION ALL SELECT sensor, NULL, value FROM ({UPLOADED_VALUES})),
gaps AS (
    SELECT *, count(recent) OVER upwards / nullif(count(recent) OVER whole, 0)
              - count(baseline) OVER upwards / nullif(count(baseline) OVER whole, 0) AS gap
    FROM sides WHERE isfinite(coalesce(baseline, recent))
    WINDOW whole AS (PARTITION BY sensor), upwards AS (PARTITION BY sensor ORDER BY coalesce(baseline, recent)))
SELECT sensor, count(baseline) AS baseline_values, count(recent) AS recent_values,
       avg(baseline) AS baseline_mean, avg(recent) AS recent_mean, max(abs(gap)) AS distance
FROM gaps GROUP BY sensor"""

FAULT_WARNING_LEAD_TIMES = f"""WITH {TUNED_TRIGGERS},
faults AS (SELECT DISTINCT inspection_id, turbine_id, inspected_at FROM inspections WHERE fault_found)
SELECT *, (epoch_us(inspected_at) - epoch_us(first_warning_at)) / 3600e6 AS lead_hours
FROM (SELECT faults.*, count(read_at) AS warnings, min(read_at) AS first_warning_at
      FROM faults LEFT JOIN (FROM triggers WHERE triggered_by IS NOT NULL) AS fired
        ON fired.turbine_id = faults.turbine_id
       AND read_at >= inspected_at - INTERVAL 72 HOUR AND read_at < inspected_at
      GROUP BY ALL)"""

POLICY_HISTORY_REPLAY = f"""WITH {CLASSIFIER_SCORES}, {POLICY_ENTRIES}
SELECT * FROM (
    SELECT model, row_index, turbine_id, true_label, score, change_id, threshold, policy
    FROM classified JOIN entries USING (model) WHERE effective_at <= read_at
    QUALIFY row_number() OVER (PARTITION BY model, row_index ORDER BY effective_at DESC) = 1)
WHERE score >= threshold"""

POLICY_CHANGELOG_MERGE = f"""WITH {CLASSIFIER_SCORES}, {sql.probability_sweep()}, {POLICY_ENTRIES},
merged AS (
    SELECT * FROM (
        SELECT model, effective_at AS valid_from, threshold, policy, 0 AS is_new FROM entries
        UNION ALL
        SELECT model, TIMESTAMP '2025-03-10 06:00:00', threshold, policy, 1 FROM {best_f1("probability_sweep")})
    QUALIFY row_number() OVER (PARTITION BY model, valid_from ORDER BY is_new DESC) = 1)
SELECT model, valid_from, lead(valid_from) OVER (PARTITION BY model ORDER BY valid_from) AS valid_to,
       threshold, policy, is_new
FROM merged"""
