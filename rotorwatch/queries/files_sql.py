"""DuckDB reference SQL for the file queries, built on a field-level CSV tokenizer."""

from rotorwatch.functions.text import NULL_MARKERS
from rotorwatch.names import SENSORS
from rotorwatch.queries.inputs_sql import (
    count_if,
    finite_or_null,
    number,
    binary_label,
    rounded,
)

_MISSING = f"text IN {NULL_MARKERS}"
_CLOSED_FIELD = r'"((?:[^"]|"")*)"((?:[^",\n][^,\n]*)?)'


def _parse_files(files: str) -> str:
    """Build ``header``, ``records`` and ``cells`` CTEs from the readable CSVs in ``files`` (``id``, ``content``)."""
    return rf"""files AS ({files}),
token_lists AS (
    SELECT id, regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', '') || chr(10),
                                  '(?:{_CLOSED_FIELD}|[^,\n]*)[,\n]') AS tokens
    FROM files),
tokens AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
           sum(ends_with(token, chr(10))::INT) OVER (PARTITION BY id ORDER BY token_no DESC) AS lines_left
    FROM (SELECT id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no FROM token_lists)),
fields AS (
    SELECT id, dense_rank() OVER (PARTITION BY id ORDER BY lines_left DESC) - 2 AS record_no,
           (row_number() OVER (PARTITION BY id, lines_left ORDER BY token_no) - 1)::INT AS column_no,
           starts_with(raw, '"') AND NOT regexp_full_match(raw, '{_CLOSED_FIELD}') AS unclosed,
           if(starts_with(raw, '"'), replace(regexp_extract(raw, '^{_CLOSED_FIELD}$', 1), '""', '"')
                                     || regexp_extract(raw, '^{_CLOSED_FIELD}$', 2), raw) AS text
    FROM (SELECT * FROM tokens QUALIFY count(*) OVER (PARTITION BY id, lines_left) > 1 OR regexp_matches(raw, '\S'))),
readable AS (
    SELECT id FROM fields GROUP BY id
    HAVING NOT bool_or(unclosed) AND max(column_no) = max(column_no) FILTER (record_no = -1)),
header AS (
    SELECT id, column_no, text AS column_name, column_no = min(column_no) OVER (PARTITION BY id, text) AS is_meant
    FROM fields JOIN readable USING (id) WHERE record_no = -1),
records AS (SELECT DISTINCT id, record_no FROM fields JOIN readable USING (id) WHERE record_no >= 0),
cells AS (
    SELECT id, record_no, column_no, column_name, is_meant, coalesce(text, '') AS text
    FROM records JOIN header USING (id) LEFT JOIN fields USING (id, record_no, column_no))"""


def _cell(name: str, value: str) -> str:
    return f"max({value}) FILTER (is_meant AND column_name = '{name}')"


_UPLOADS = _parse_files("SELECT upload_id AS id, * FROM csv_uploads")
_TEXT = f"if({_MISSING}, NULL, text)"

TYPED_READINGS = f"""WITH {_UPLOADS}
SELECT id AS upload_id, record_no, {_cell("Turbine_ID", _TEXT)} AS turbine_id,
       {_cell("Maintenance_Label", "coalesce(value > 0, false)::INT")} AS true_label,
       {", ".join(f"{_cell(sensor, finite_or_null('value'))} AS {sensor}" for sensor in SENSORS)}
FROM (SELECT *, {number("text")} AS value FROM cells)
WHERE id IN (SELECT id FROM header WHERE column_name = 'Maintenance_Label')
GROUP BY id, record_no"""

UPLOADED_VALUES = f"""WITH {_UPLOADS}
SELECT column_name AS sensor, {number("text")} AS value FROM cells WHERE is_meant AND column_name IN {SENSORS}"""

LOAD_READING_FILES = f"""
SELECT row_number() OVER (ORDER BY upload_id, record_no) - 1 AS row_index, * FROM ({TYPED_READINGS})"""

VALIDATE_READING_FILES = f"""WITH {_UPLOADS},
shapes AS (
    SELECT id, count(*)::INT AS column_count, bool_or(column_name = 'Maintenance_Label') AS labelled,
           bool_or(column_name = 'Turbine_ID')::INT AS has_turbine_id,
           (SELECT count(*) FROM records WHERE records.id = header.id) AS record_count,
           (SELECT {count_if(f"{binary_label('text')} = 1")} FROM cells
            WHERE cells.id = header.id AND is_meant AND column_name = 'Maintenance_Label') AS positives
    FROM header GROUP BY id)
SELECT upload_id, file_name,
       CASE WHEN labelled THEN 'ok' WHEN NOT labelled THEN 'no_label' ELSE 'unreadable' END AS status,
       column_count, record_count, has_turbine_id, if(labelled, positives, NULL) AS positives
FROM files LEFT JOIN shapes USING (id)"""

INFER_FEATURE_COLUMNS = rf"""WITH {_UPLOADS},
types AS (
    SELECT id, column_no,
           CASE WHEN bool_and(regexp_full_match(text, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(text AS BIGINT) IS NOT NULL)
                THEN 'bigint'
                WHEN bool_and({number("text")} IS NOT NULL OR {_MISSING}) THEN 'double'
                WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean' END AS fitting
    FROM cells GROUP BY ALL)
SELECT id AS upload_id, column_no, column_name, coalesce(fitting, 'string') AS inferred_type,
       (inferred_type IN ('bigint', 'double') AND column_name != 'Maintenance_Label')::INT AS is_feature
FROM header LEFT JOIN types USING (id, column_no)"""

_SECTIONS = _parse_files(
    """
    SELECT run_id || '/' || section AS id, run_id, section, file_name, content
    FROM (SELECT run_id, unnest(['results_balanced_thresholds', 'anomaly_results', 'top_thresholds_supervised',
                 'top_thresholds_anomaly', 'top_anomalies_IsolationForest', 'top_anomalies_OneClassSVM']) AS section
          FROM (SELECT DISTINCT run_id FROM result_files)) AS wanted
    LEFT JOIN (SELECT *, CASE WHEN file_name IN ('results_balanced_thresholds_nb.csv', 'anomaly_results_nb.csv')
                              THEN file_name[:-8] WHEN ends_with(file_name, '.csv') THEN file_name[:-5] END AS section
               FROM result_files) AS offered USING (run_id, section)
    QUALIFY row_number() OVER (PARTITION BY run_id, section ORDER BY length(file_name)) = 1"""
)

RESOLVE_RESULT_FILES = f"""WITH {_SECTIONS}
SELECT run_id, section, file_name,
       CASE WHEN file_name IS NULL THEN 'missing' WHEN id IN (FROM readable) THEN 'ok' ELSE 'unreadable' END AS status,
       if(id IN (FROM readable), (SELECT count(*) FROM records WHERE records.id = files.id), NULL) AS record_count
FROM files"""

REPORT_TABLES = f"""WITH {_SECTIONS},
numbers AS (SELECT *, starts_with(section, 'top_anomalies') AS is_top_list, {number("text")} AS value
            FROM cells JOIN (SELECT id, run_id, section FROM files) USING (id))
SELECT run_id, section, record_no::INT AS record_no, column_no, column_name,
       if(is_top_list, value, {rounded("value")}) AS cell_number,
       if(value IS NULL, {_TEXT}, NULL) AS cell_text
FROM numbers WHERE record_no < 20 OR NOT is_top_list"""

BEST_MODEL_PER_RUN = f"""WITH {_SECTIONS},
results AS (
    SELECT run_id, if(section = 'anomaly_results', 'anomaly', 'supervised') AS family, record_no,
           {_cell("model", _TEXT)} AS model,
           {", ".join(f"{_cell(name, number('text'))} AS {name}" for name in ("f1", "roc_auc", "pr_auc"))}
    FROM cells JOIN files USING (id) WHERE section IN ('results_balanced_thresholds', 'anomaly_results')
    GROUP BY run_id, section, record_no)
SELECT * EXCLUDE (record_no) FROM results WHERE if(family = 'anomaly', pr_auc, f1) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_id, family ORDER BY if(family = 'anomaly', pr_auc, f1) DESC, record_no) = 1"""

_ALERT_TEXTS = ("turbine_id", "triggered_by", "rf_policy", "gbdt_policy")

ALERT_CSV_ROUND_TRIP = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _ALERT_TEXTS)}) FROM alert_feed"""
