"""DuckDB reference SQL for the expected output of the streaming queries after all input is processed."""

from rotorwatch.queries import files_sql
from rotorwatch.queries import inputs_sql as sql
from rotorwatch.queries.inputs_sql import count_if

_AT_ONE_HALF = sql.triggers(
    "(SELECT unnest(['RandomForest', 'GBDT']) AS model, 5e-1 AS threshold, 'default' AS policy)"
)

STREAM_READING_FILES = files_sql.TYPED_READINGS

STREAM_UNION_ALERTS = f"""WITH {sql.POLICY_ENTRIES},
{sql.triggers("(FROM entries QUALIFY row_number() OVER (PARTITION BY model ORDER BY effective_at DESC) = 1)")}
SELECT * EXCLUDE (read_at) FROM triggers WHERE triggered_by IS NOT NULL"""

STREAM_SMS_MESSAGES = f"""
SELECT DISTINCT run_id, row_index, nullif(turbine_id, '') AS turbine_id,
       {sql.message("alert_feed.turbine_id", "triggered_by")} AS message
FROM alert_feed"""

STREAM_ALERT_EPISODES = """
WITH alerts AS (
    SELECT DISTINCT run_id, row_index, turbine_id, read_at FROM alert_feed
    WHERE turbine_id IS NOT NULL AND read_at IS NOT NULL),
marked AS (
    SELECT *, read_at > lag(read_at) OVER (PARTITION BY turbine_id ORDER BY read_at) + INTERVAL 6 HOUR AS opens
    FROM alerts)
SELECT turbine_id, min(read_at) AS first_read_at, max(read_at) AS last_read_at, count(*) AS alerts
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY turbine_id ORDER BY read_at) AS episode FROM marked)
GROUP BY turbine_id, episode"""

STREAM_PROBABILITY_SWEEP = f"""WITH {sql.CLASSIFIER_SCORES}, {sql.probability_sweep()}
SELECT *, (row_number() OVER (PARTITION BY model ORDER BY f1 DESC, step) = 1)::INT AS is_best FROM probability_sweep"""

STREAM_SITE_ALERT_COUNTS = f"""WITH {_AT_ONE_HALF}
SELECT {sql.SITE} AS site_name, date_trunc('hour', read_at) AS hour_start, count(*) AS reading_count,
       {count_if("rf_trigger = 1")} AS rf_alerts, {count_if("gbdt_trigger = 1")} AS gbdt_alerts,
       count(triggered_by) AS union_alerts
FROM triggers LEFT JOIN turbines USING (turbine_id) WHERE read_at IS NOT NULL GROUP BY 1, 2"""

STREAM_TURBINE_STATUS = f"""WITH {_AT_ONE_HALF}
SELECT turbine_id, count(*) OVER own AS reading_count, count(triggered_by) OVER own AS alerts,
       row_index, read_at, prob_rf, prob_gbdt, (triggered_by IS NOT NULL)::INT AS needs_inspection
FROM triggers WHERE turbine_id IS NOT NULL AND read_at IS NOT NULL
WINDOW own AS (PARTITION BY turbine_id)
QUALIFY row_number() OVER (PARTITION BY turbine_id ORDER BY read_at DESC, row_index DESC) = 1"""

STREAM_TOP_ANOMALIES = f"WITH {sql.TOP_LISTS} SELECT * FROM top"
