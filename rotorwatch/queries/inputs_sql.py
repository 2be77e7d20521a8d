"""Shared SQL fragments for the DuckDB reference queries. They favour simplicity over performance."""

from rotorwatch.names import SENSORS

NUMBER_PATTERN = r"(?i)[ \t\n\v\f\r]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)[ \t\n\v\f\r]*"


def number(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}') THEN TRY_CAST({expr} AS DOUBLE) END"


def binary_label(expr: str) -> str:
    return f"coalesce({number(expr)} > 0, false)::INT"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def rounded(expr: str) -> str:
    """Build an expression that rounds to four decimal places using half-even rounding."""
    scaled = f"({expr} * 10000)"
    return f"if(abs({scaled} - trunc({scaled})) = 0.5, 2 * round({scaled} / 2), round({scaled})) / 10000"


def message(turbine: str, models: str, site: str = "'Wind Farm'") -> str:
    return f"""'⚠️ Maintenance Alert: Turbine ' || coalesce(nullif({turbine}, ''), 'nan') || ' at ' || {site}
        || ' requires inspection. Triggered by ' || coalesce(replace(nullif({models}, ''), ',', ' & '), 'model')
        || ' model(s). Generated on 2025-03-10 06:00:00.'"""


SITE = "coalesce(turbines.site_name, 'Wind Farm')"

EXAMPLES = f"""examples AS (
    SELECT *, {binary_label("maintenance_label")} AS true_label,
           [{", ".join(f"{sensor}::DOUBLE" for sensor in SENSORS)}] AS features,
           coalesce({" AND ".join(f"isfinite({sensor}::DOUBLE)" for sensor in SENSORS)}, false) AS usable
    FROM readings)"""

CLASSIFIER_SCORES = """classified AS (
    SELECT * FROM (
        SELECT 'RandomForest' AS model, row_index, true_label, prob_rf AS score, turbine_id, read_at
        FROM classifier_scores
        UNION ALL
        SELECT 'GBDT', row_index, true_label, prob_gbdt, turbine_id, read_at FROM classifier_scores)
    WHERE isfinite(score))"""

DETECTOR_SCORES = """detected AS (
    SELECT DISTINCT model, row_index, true_label, score FROM detector_scores WHERE isfinite(score))"""

ALL_SCORES = f"""{CLASSIFIER_SCORES}, {DETECTOR_SCORES},
scored AS (SELECT model, row_index, true_label, score FROM classified UNION ALL SELECT * FROM detected)"""

CONFUSION_COUNTS = f"""{count_if("score >= threshold AND true_label = 1")} AS tp,
    {count_if("score >= threshold AND true_label = 0")} AS fp,
    {count_if("score < threshold AND true_label = 1")} AS fn,
    {count_if("score < threshold AND true_label = 0")} AS tn"""

METRIC_EXPRESSIONS = f"""{ratio("tp + tn", "tp + fp + fn + tn")} AS accuracy, {ratio("tp", "tp + fp")} AS "precision",
    {ratio("tp", "tp + fn")} AS recall, {ratio("2 * tp", "2 * tp + fp + fn")} AS f1"""


def probability_sweep(source: str = "classified", group_by: str = "model") -> str:
    return f"""probability_sweep AS (
    SELECT *, {METRIC_EXPRESSIONS} FROM (
        SELECT {group_by}, step, threshold, {CONFUSION_COUNTS}
        FROM (SELECT *, (step + 1) / 20 AS threshold FROM (SELECT *, unnest(range(19))::INT AS step FROM {source}))
        GROUP BY ALL))"""


PERCENTILE_GRID = """sorted AS (
    SELECT model, list(score ORDER BY score) AS scores, count(*) - 1 AS top FROM detected GROUP BY ALL),
percentiles AS (
    SELECT model, percent, scores[floor(spot)::BIGINT + 1] AS below,
           below + (spot - floor(spot)) * (scores[ceil(spot)::BIGINT + 1] - below) AS value
    FROM (SELECT *, top * percent / 100 AS spot FROM (SELECT *, unnest([5, 95]) AS percent FROM sorted))),
grid AS (
    SELECT model, step, CASE WHEN step = 30 THEN hi ELSE lo + step * ((hi - lo) / 30) END AS threshold
    FROM (SELECT *, unnest(range(31))::INT AS step
          FROM (SELECT model, min(value) AS lo, max(value) AS hi FROM percentiles GROUP BY ALL)))"""

SCORE_SWEEP = f"""{PERCENTILE_GRID},
score_sweep AS (
    SELECT *, {METRIC_EXPRESSIONS}
    FROM (SELECT model, step, threshold, {CONFUSION_COUNTS} FROM detected JOIN grid USING (model) GROUP BY ALL))"""


def best_f1(sweep: str, group_by: str = "model") -> str:
    return f"""(SELECT *, 'best_f1' AS policy FROM {sweep}
        QUALIFY row_number() OVER (PARTITION BY {group_by} ORDER BY f1 DESC, step) = 1)"""


def best_recall_at_precision(
    sweep: str, min_precision: float, group_by: str = "model"
) -> str:
    """Build a subquery selecting the highest recall that meets ``min_precision``, falling back to the best F1."""
    qualifies = f'"precision" >= {min_precision}::DOUBLE'
    return f"""(SELECT *, if({qualifies}, 'min_precision>={min_precision}', 'fallback_best_f1') AS policy FROM {sweep}
        QUALIFY row_number() OVER (
            PARTITION BY {group_by} ORDER BY {qualifies} DESC, if({qualifies}, recall, f1) DESC, step) = 1)"""


def points(source: str, group_by: str = "model") -> str:
    return f"""points AS (
    SELECT *, (sum(pos) OVER downwards)::BIGINT AS tp, (sum(neg) OVER downwards)::BIGINT AS fp,
           (sum(pos) OVER whole)::BIGINT AS positives, (sum(neg) OVER whole)::BIGINT AS negatives
    FROM (SELECT {group_by}, score, {count_if("true_label = 1")} AS pos, {count_if("true_label = 0")} AS neg
          FROM {source} GROUP BY ALL)
    WINDOW whole AS (PARTITION BY {group_by}), downwards AS (PARTITION BY {group_by} ORDER BY score DESC))"""


def areas(source: str, group_by: str = "model") -> str:
    """Build a CTE that computes ROC AUC (using the rank-sum formula) and average precision."""
    return f"""areas AS (
    SELECT {group_by}, count(*) AS row_count, {count_if("true_label = 1")} AS positives,
           {count_if("true_label = 0")} AS negatives, avg(score) AS mean_score,
           avg(score) FILTER (true_label = 1) AS positive_mean, avg(score) FILTER (true_label = 0) AS negative_mean,
           (sum(mid_rank) FILTER (true_label = 1) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS roc_auc,
           coalesce(avg(own_precision) FILTER (true_label = 1), 0) AS pr_auc
    FROM (SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank,
                 avg(true_label) OVER (PARTITION BY {group_by} ORDER BY score DESC) AS own_precision
          FROM {source} WINDOW upwards AS (PARTITION BY {group_by} ORDER BY score))
    GROUP BY {group_by})"""


def triggers(
    thresholds_sql: str, default_threshold: str = "NULL", default_policy: str = "NULL"
) -> str:
    """Build CTEs adding trigger flags to all classifier scores. Models not in ``thresholds_sql`` use the defaults."""

    def build_threshold_columns(model: str, prefix: str) -> str:
        from_clause = f"FROM picks WHERE model = '{model}'"
        return f"""coalesce((SELECT threshold {from_clause}), {default_threshold}::DOUBLE) AS {prefix}_threshold_used,
            coalesce((SELECT policy {from_clause}), {default_policy}) AS {prefix}_policy"""

    return f"""picks AS {thresholds_sql},
triggers AS (
    SELECT row_index, true_label, prob_rf, prob_gbdt,
           coalesce(prob_rf >= rf_threshold_used, false)::INT AS rf_trigger,
           coalesce(prob_gbdt >= gbdt_threshold_used, false)::INT AS gbdt_trigger, turbine_id,
           [NULL, 'RF', 'GBDT', 'RF,GBDT'][1 + rf_trigger + 2 * gbdt_trigger] AS triggered_by,
           rf_threshold_used, gbdt_threshold_used, rf_policy, gbdt_policy, read_at
    FROM (SELECT * REPLACE ({finite_or_null("prob_rf")} AS prob_rf, {finite_or_null("prob_gbdt")} AS prob_gbdt),
                 {build_threshold_columns("RandomForest", "rf")}, {build_threshold_columns("GBDT", "gbdt")}
          FROM classifier_scores))"""


TUNED_TRIGGERS = f"""{CLASSIFIER_SCORES}, {probability_sweep()},
{triggers(best_f1("probability_sweep"), "0.05", "'best_f1'")}"""

LATEST_ALERTS = """latest AS (
    SELECT * FROM alert_feed
    QUALIFY row_number() OVER (PARTITION BY run_id, row_index ORDER BY exported_at DESC) = 1)"""

TOP_LISTS = f"""{DETECTOR_SCORES},
top AS (
    SELECT model, (row_number() OVER (PARTITION BY model ORDER BY score DESC, row_index))::INT AS rank_no,
           row_index, score, true_label
    FROM detected QUALIFY rank_no <= 50)"""

POLICY_ENTRIES = """entries AS (
    SELECT * FROM policy_changes WHERE effective_at IS NOT NULL AND isfinite(threshold)
    QUALIFY row_number() OVER (PARTITION BY model, effective_at ORDER BY change_id DESC) = 1)"""
