"""Shared DuckDB SQL fragments. The connection time zone must be UTC."""

from runledger.vocabulary import EVENT_DETAIL_TYPE, EVENT_SOURCE

AS_OF_TIMESTAMP = "TIMESTAMPTZ '2024-01-31 07:00:00+00'"
CUTOFF = "TIMESTAMPTZ '2024-01-24 07:00:00+00'"
OPEN_STATES_SQL = "('STARTING', 'WAITING', 'RUNNING', 'STOPPING')"
TERMINAL_STATES_SQL = "('SUCCEEDED', 'FAILED', 'STOPPED', 'TIMEOUT', 'ERROR')"
OPEN_STATE_ORDER = (
    "list_position(['STARTING', 'WAITING', 'RUNNING', 'STOPPING'], state)"
)

RUN_FIELDS = """job_name, job_run_id, job_state, started_on, completed_on, execution_time_seconds, error_message,
    max_capacity, allocated_capacity, dpu_seconds"""
COUNTS = """count(*) AS total_runs,
    count(*) FILTER (job_state = 'SUCCEEDED') AS success_count,
    count(*) FILTER (job_state = 'FAILED') AS failure_count"""
MEAN_DURATION = """(sign(sum(execution_time_seconds))
    * (((abs(sum(execution_time_seconds)) * 1000)::HUGEINT // nullif(count(execution_time_seconds), 0) + 5) // 10)
    * 0.01)::DECIMAL(12, 2) AS avg_execution_time_seconds"""
RANK_ORDER = "failure_count DESC, total_runs DESC, job_name"
LAST_RUN = """first(job_state ORDER BY started_on DESC, job_run_id DESC) AS last_run_state,
    max(started_on) AS last_run_time"""
LAST_ERROR = "first(error_message ORDER BY started_on DESC, job_run_id DESC) AS last_error_message"

EVENTS = "(SELECT * EXCLUDE (detail), detail.job_name, detail.job_run_id, detail.state FROM state_events)"
IS_STATE_CHANGE = f"coalesce(source = '{EVENT_SOURCE}' AND detail_type = '{EVENT_DETAIL_TYPE}', false)"
HAS_KEYS = "coalesce(job_name <> '' AND job_run_id <> '', false)"
ACCEPTED_EVENTS = f"(FROM {EVENTS} WHERE {IS_STATE_CHANGE} AND {HAS_KEYS})"
RECENT_RUNS = f"(FROM job_runs WHERE started_on >= {CUTOFF})"

_NUMBER_TYPES = {
    "execution_time_seconds": "DECIMAL(12, 2)",
    "max_capacity": "DECIMAL(8, 2)",
    "allocated_capacity": "INTEGER",
    "dpu_seconds": "DECIMAL(14, 4)",
}
_TEXT_LIMITS = {"job_name": 255, "job_run_id": 255, "job_state": 50}


def seconds(start: str, end: str) -> str:
    """Build SQL for the elapsed seconds between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def parse_iso_time(text_expr: str) -> str:
    """Build SQL that parses an ISO 8601 string as a timestamp, or returns null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') THEN TRY_CAST({text_expr} AS TIMESTAMPTZ) END"


def latest_records(records: str = "run_records") -> str:
    """Build SQL that selects the record with the highest ``record_id`` for each run."""
    return f"""(FROM {records} WHERE job_run_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY job_run_id ORDER BY record_id DESC) = 1)"""


def checked(records: str) -> str:
    """Build SQL that casts numeric columns to their storage types and adds a ``violations`` column."""
    cast_exprs = {
        name: f"TRY_CAST({name}::VARCHAR AS {sql_type})"
        for name, sql_type in _NUMBER_TYPES.items()
    }
    violation_conditions = {
        name: f"NOT isnan({name}) AND {expr} IS NULL"
        for name, expr in cast_exprs.items()
    }
    violation_conditions |= {
        name: f"{name} IS NULL OR length({name}) > {limit}"
        for name, limit in _TEXT_LIMITS.items()
    }
    replacements_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in cast_exprs.items()
    )
    violations_sql = ", ".join(
        f"CASE WHEN {violation_conditions[name]} THEN '{name}' END"
        for name in sorted(violation_conditions)
    )
    return f"(SELECT * REPLACE ({replacements_sql}), concat_ws(',', {violations_sql}) AS violations FROM {records})"


def ingest_updates(
    events: str = ACCEPTED_EVENTS,
    records: str = "run_records",
    write_time: str = AS_OF_TIMESTAMP,
) -> str:
    """Build SQL for the rows written by ingesting accepted events, excluding ``id``."""
    return f"""(SELECT {RUN_FIELDS}, {write_time} AS recorded_at
        FROM {checked(latest_records(records))} SEMI JOIN {events} USING (job_name, job_run_id) WHERE violations = '')"""


def upserted_runs(updates: str, target_table: str = "job_runs") -> str:
    """Build SQL for the contents of a run table after an upsert, excluding ``id``."""
    return f"""(WITH updates AS (SELECT {RUN_FIELDS}, recorded_at FROM {updates})
        FROM updates UNION ALL SELECT {RUN_FIELDS}, recorded_at FROM {target_table} ANTI JOIN updates USING (job_run_id))"""


def with_write_outcomes(updates: str) -> str:
    """Build SQL that labels each update as inserted, unchanged or changed relative to the stored runs."""
    return f"""(WITH updates AS {updates},
        unchanged AS (SELECT {RUN_FIELDS} FROM updates INTERSECT SELECT {RUN_FIELDS} FROM job_runs)
        SELECT *, CASE WHEN job_run_id NOT IN (SELECT job_run_id FROM job_runs) THEN 'inserted'
                       WHEN job_run_id IN (SELECT job_run_id FROM unchanged) THEN 'unchanged'
                       ELSE 'changed' END AS outcome
        FROM updates)"""
