"""DuckDB reference SQL for the field queries."""

from runledger.queries.common_sql import (
    RUN_FIELDS,
    checked,
    latest_records,
    parse_iso_time,
)

_JSON_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_INTEGER_PATTERN = r"[+-]?\d+"

EXPORTED_RUNS = """(
    SELECT export_id, exported_at,
           CASE WHEN json_type(document, '$.JobRun') = 'OBJECT' THEN document->'JobRun' END AS run
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS document FROM run_exports)
)"""


def _coerce_number(key: str, pattern: str, numeric_func: str, result_type: str) -> str:
    text_expr = f"trim(run->>'{key}', ' ')"
    type_expr = f"json_type(run, '$.{key}')"
    return f"""CASE WHEN {type_expr} = 'BOOLEAN' THEN ({text_expr} = 'true')::{result_type}
                    WHEN regexp_full_match({text_expr}, '{pattern}') THEN TRY_CAST({text_expr} AS {result_type})
                    WHEN {type_expr} IN {_JSON_NUMBER_TYPES} THEN TRY_CAST({numeric_func}({text_expr}::DOUBLE) AS {result_type}) END"""


def _coerce_double(key: str) -> str:
    return _coerce_number(key, _DECIMAL_PATTERN, "", "DOUBLE")


MAP_RUN_FIELDS = f"""
SELECT export_id, run IS NOT NULL AS readable,
       run->>'JobName' AS job_name, run->>'Id' AS job_run_id, run->>'JobRunState' AS job_state,
       {parse_iso_time("(run->>'StartedOn')")} AS started_on, {parse_iso_time("(run->>'CompletedOn')")} AS completed_on,
       {_coerce_double("ExecutionTime")} AS execution_time_seconds, run->>'ErrorMessage' AS error_message,
       {_coerce_double("MaxCapacity")} AS max_capacity,
       {_coerce_number("AllocatedCapacity", _INTEGER_PATTERN, "trunc", "BIGINT")} AS allocated_capacity,
       {_coerce_double("DPUSeconds")} AS dpu_seconds,
       ((run->>'StartedOn') IS NOT NULL AND started_on IS NULL)
           OR ((run->>'CompletedOn') IS NOT NULL AND completed_on IS NULL) AS bad_time
FROM {EXPORTED_RUNS}
"""

COERCE_STRING = f"SELECT export_id, job_name, job_run_id, job_state, error_message FROM ({MAP_RUN_FIELDS})"

COERCE_FLOAT = f"SELECT export_id, execution_time_seconds, max_capacity, dpu_seconds FROM ({MAP_RUN_FIELDS})"

COERCE_INT = f"SELECT export_id, allocated_capacity FROM ({MAP_RUN_FIELDS})"

COERCE_TIMESTAMP = f"SELECT export_id, started_on, completed_on FROM ({MAP_RUN_FIELDS})"

RUN_METADATA_SOURCE = f"SELECT job_run_id, * EXCLUDE (job_run_id) FROM (SELECT {RUN_FIELDS} FROM {latest_records()})"

QUANTIZE_DECIMALS = f"SELECT record_id, execution_time_seconds, max_capacity, dpu_seconds FROM {checked('run_records')}"

CHECK_RUN_CONSTRAINTS = f"""
SELECT DISTINCT record_id, violations = '' AS accepted, violations,
       execution_time_seconds, max_capacity, allocated_capacity, dpu_seconds
FROM {checked("run_records")}
"""

CUSTOM_COERCION = r"""
SELECT DISTINCT record_id, job_run_id,
       CASE WHEN regexp_full_match(worker_type, 'W\.[0-9]{1,4}X') THEN worker_type[3:-2]::INTEGER END AS worker_size,
       CASE WHEN error_message IS NOT NULL
            THEN coalesce(nullif(trim(regexp_extract(error_message, '^[^\r\n]*'), ' '), ''), '(blank)')
       END AS error_headline
FROM run_records
"""

COERCION_LOSSES = f"""
WITH fields AS (
    SELECT exported_at::DATE AS export_date, run,
           unnest(['ExecutionTime', 'MaxCapacity', 'DPUSeconds', 'AllocatedCapacity']) AS source_key
    FROM {EXPORTED_RUNS} WHERE run IS NOT NULL
), judged AS (
    SELECT *, trim(run->>source_key, ' ') AS content,
           json_type(run->source_key) IN {_JSON_NUMBER_TYPES} OR json_type(run->source_key) = 'BOOLEAN'
               OR regexp_full_match(content, if(source_key = 'AllocatedCapacity', '{_INTEGER_PATTERN}', '{_DECIMAL_PATTERN}'))
               AS converted
    FROM fields
)
SELECT export_date, source_key, count(*) FILTER (content IS NULL) AS missing_count,
       count(*) FILTER (converted) AS converted_count, count(content) FILTER (NOT converted) AS lost_count
FROM judged GROUP BY ALL
"""

EXPORT_SCHEMA_DRIFT = f"""
SELECT entry.key AS source_key,
       CASE WHEN entry.type IN {_JSON_NUMBER_TYPES} THEN 'number' WHEN entry.type = 'VARCHAR' THEN 'string'
            ELSE lower(entry.type) END AS json_type,
       count(DISTINCT export_id) AS export_count, min(exported_at) AS first_seen, max(exported_at) AS last_seen,
       entry.key IN ('JobName', 'Id', 'JobRunState', 'StartedOn', 'CompletedOn', 'ExecutionTime', 'ErrorMessage',
                     'MaxCapacity', 'AllocatedCapacity', 'DPUSeconds') AS mapped
FROM {EXPORTED_RUNS}, json_each(run) entry GROUP BY ALL
"""
