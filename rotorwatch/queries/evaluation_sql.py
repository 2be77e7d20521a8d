"""DuckDB reference SQL for the evaluation queries. Approximate results are checked against these within a tolerance."""

from rotorwatch.queries import inputs_sql as sql
from rotorwatch.queries.inputs_sql import (
    CLASSIFIER_SCORES,
    DETECTOR_SCORES,
    ALL_SCORES,
    areas,
    best_f1,
    points,
    ratio,
    best_recall_at_precision,
)

_CLASSIFIER_SWEEP = f"WITH {CLASSIFIER_SCORES}, {sql.probability_sweep()}"
_DETECTOR_SWEEP = f"WITH {DETECTOR_SCORES}, {sql.SCORE_SWEEP}"
_POINTS = f"WITH {ALL_SCORES}, {points('scored')}"
_MEASURES = 'accuracy, "precision", recall, f1'

CLASSIFICATION_METRICS = f"""{_CLASSIFIER_SWEEP}
SELECT * EXCLUDE (step) FROM probability_sweep WHERE threshold = 0.5"""

PREDICTED_LABELS = f"""{_CLASSIFIER_SWEEP}
SELECT model, row_index, true_label, score, threshold, (score >= threshold)::INT AS predicted_label
FROM classified JOIN {best_f1("probability_sweep")} USING (model)"""

PROBABILITY_SWEEP = f"{_CLASSIFIER_SWEEP} SELECT model, step, threshold, {_MEASURES} FROM probability_sweep"

PERCENTILE_GRID = f"WITH {DETECTOR_SCORES}, {sql.PERCENTILE_GRID} SELECT * FROM grid"

SCORE_SWEEP = (
    f"{_DETECTOR_SWEEP} SELECT model, step, threshold, {_MEASURES} FROM score_sweep"
)

SCORE_HISTOGRAM = f"""WITH {DETECTOR_SCORES},
ranges AS (
    SELECT model, if(min(score) = max(score), 0.5, 0) AS margin, min(score) - margin AS lo, max(score) + margin AS hi
    FROM detected GROUP BY model),
bins AS (
    SELECT model, bin_no, lo + bin_no * ((hi - lo) / 40) AS bin_low,
           if(bin_no = 39, hi, lo + (bin_no + 1) * ((hi - lo) / 40)) AS bin_high
    FROM (SELECT *, unnest(range(40))::INT AS bin_no FROM ranges))
SELECT bins.*, {sql.count_if("score >= bin_low AND (score < bin_high OR bin_no = 39)")} AS row_count
FROM bins JOIN detected USING (model) GROUP BY ALL"""

MINMAX_SCORES = f"""WITH {DETECTOR_SCORES}
SELECT model, row_index, score,
       (score - min(score) OVER own) / (max(score) OVER own - min(score) OVER own + 1e-9) AS scaled_score
FROM detected WINDOW own AS (PARTITION BY model)"""

ROC_CURVE = f"""{_POINTS},
kept AS (
    SELECT model, score AS threshold, tp, fp, positives, negatives FROM points
    WINDOW downwards AS (PARTITION BY model ORDER BY score DESC)
    QUALIFY lag(score) OVER downwards IS NULL OR lead(score) OVER downwards IS NULL
         OR lead(pos) OVER downwards != pos OR lead(neg) OVER downwards != neg)
SELECT model, threshold, tp, fp, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM (FROM kept UNION ALL SELECT DISTINCT model, NULL, 0, 0, positives, negatives FROM points)"""

PRECISION_RECALL_CURVE = f"""{_POINTS}
SELECT model, score AS threshold, tp, fp, tp / (tp + fp) AS "precision", {ratio("tp", "positives")} AS recall
FROM points
UNION ALL SELECT model, max(score), 0, 0, 1, 0 FROM points GROUP BY model"""

ROC_AUC = f"WITH {ALL_SCORES}, {areas('scored')} SELECT model, positives, negatives, roc_auc FROM areas"

AVERAGE_PRECISION = f"WITH {ALL_SCORES}, {areas('scored')} SELECT model, row_count, positives, pr_auc FROM areas"

EXACT_OPERATING_POINTS = f"""{_POINTS},
candidates AS (
    SELECT model, score AS threshold, tp + fp AS alerts, tp / (tp + fp) AS "precision",
           {ratio("tp", "positives")} AS recall, 2 * tp / (tp + fp + positives) AS f1
    FROM points),
picks AS (
    (SELECT DISTINCT ON (model) 'best_f1' AS goal, * FROM candidates ORDER BY f1 DESC, threshold)
    UNION ALL
    (SELECT DISTINCT ON (model) 'precision_0.5', * FROM candidates WHERE "precision" >= 5e-1 ORDER BY threshold)
    UNION ALL
    (SELECT DISTINCT ON (model) 'recall_0.9', * FROM candidates WHERE recall >= 9e-1 ORDER BY threshold DESC))
SELECT *
FROM (SELECT model, unnest(['best_f1', 'precision_0.5', 'recall_0.9']) AS goal FROM (SELECT DISTINCT model FROM points))
LEFT JOIN picks USING (model, goal)"""

CAPACITY_CUTOFFS = f"""{_POINTS},
budgets AS (
    SELECT *, (positives + negatives) * budget_pct // 100 AS capacity
    FROM (SELECT *, unnest([1, 2, 5, 10]) AS budget_pct
          FROM (SELECT DISTINCT model, positives, negatives FROM points))),
cutoffs AS (
    SELECT budgets.*, score AS threshold, coalesce(tp + fp, 0) AS alerts, coalesce(tp, 0) AS caught
    FROM budgets LEFT JOIN points ON budgets.model = points.model AND tp + fp <= capacity
    QUALIFY row_number() OVER (PARTITION BY budgets.model, budget_pct ORDER BY score) = 1)
SELECT model, budget_pct, capacity, threshold, alerts, caught AS tp,
       {ratio("caught", "alerts")} AS "precision", {ratio("caught", "positives")} AS recall
FROM cutoffs"""

CHEAPEST_CUTOFFS = f"""{_POINTS},
choices AS (
    SELECT model, tp + fp AS alerts, positives - tp AS missed, score AS threshold FROM points
    UNION SELECT model, 0, positives, NULL FROM points)
SELECT model, miss_cost, alerts + miss_cost * missed AS total_cost, alerts, missed, threshold
FROM (SELECT *, unnest([2, 5, 10, 50]) AS miss_cost FROM choices)
QUALIFY row_number() OVER (PARTITION BY model, miss_cost ORDER BY total_cost, alerts) = 1"""


def _top_thresholds(sweep: str) -> str:
    columns = ", ".join(
        f"{p}.{name} AS {p}_{name}"
        for p in ("p30", "p50")
        for name in ("threshold", "recall", "f1")
    )
    return f"""
SELECT best.model, best.threshold AS best_f1_threshold, best.f1 AS best_f1, best."precision" AS best_f1_precision,
       best.recall AS best_f1_recall, {columns}
FROM {best_f1(sweep)} AS best
LEFT JOIN {best_recall_at_precision(sweep, 0.3)} AS p30 ON p30.model = best.model AND p30.policy != 'fallback_best_f1'
LEFT JOIN {best_recall_at_precision(sweep, 0.5)} AS p50 ON p50.model = best.model AND p50.policy != 'fallback_best_f1'"""


TOP_THRESHOLDS_SUPERVISED = _CLASSIFIER_SWEEP + _top_thresholds("probability_sweep")

TOP_THRESHOLDS_ANOMALY = _DETECTOR_SWEEP + _top_thresholds("score_sweep")

_ALL_SWEEPS = f"""{_CLASSIFIER_SWEEP}, {DETECTOR_SCORES}, {sql.SCORE_SWEEP},
sweeps AS (FROM probability_sweep UNION ALL FROM score_sweep)"""

BEST_F1_THRESHOLD = f"{_ALL_SWEEPS} SELECT * EXCLUDE (policy) FROM {best_f1('sweeps')}"

MIN_PRECISION_THRESHOLD = f"""{_ALL_SWEEPS}
SELECT * EXCLUDE (policy) FROM {best_recall_at_precision("sweeps", 0.5)} WHERE policy != 'fallback_best_f1'"""

PICK_ALERT_THRESHOLD = f"""{_CLASSIFIER_SWEEP}
SELECT model, setting, threshold, policy, "precision", recall, f1 FROM (
    SELECT 'best_f1' AS setting, * FROM {best_f1("probability_sweep")}
    UNION ALL SELECT 'floor_0.5', * FROM {best_recall_at_precision("probability_sweep", 0.5)}
    UNION ALL SELECT 'floor_0.99', * FROM {best_recall_at_precision("probability_sweep", 0.99)})"""

SUPERVISED_RESULTS = f"""{_CLASSIFIER_SWEEP}, {areas("classified")}
SELECT model, operating_point, printf('%s@%.2f', model, threshold) AS result_name, {_MEASURES}, roc_auc, pr_auc,
       (row_number() OVER (ORDER BY f1 DESC, model, operating_point))::INT AS rank_no
FROM (SELECT *, 'default' AS operating_point FROM probability_sweep WHERE threshold = 0.5
      UNION ALL {best_f1("probability_sweep")})
JOIN areas USING (model)"""

_ROUNDED = ", ".join(
    f"{sql.rounded(name)} AS {name}"
    for name in [*_MEASURES.split(", "), "roc_auc", "pr_auc"]
)

ROUNDED_RESULTS = f"SELECT * REPLACE ({_ROUNDED}) FROM ({SUPERVISED_RESULTS})"

ANOMALY_RESULTS = f"""{_DETECTOR_SWEEP}, {areas("detected")}
SELECT model, {_MEASURES}, roc_auc, pr_auc, threshold AS best_thr,
       (row_number() OVER (ORDER BY f1 DESC, model))::INT AS rank_no
FROM {best_f1("score_sweep")} JOIN areas USING (model)"""
