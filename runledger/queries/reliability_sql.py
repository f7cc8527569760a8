"""The reliability queries in DuckDB SQL."""

from runledger.queries.common_sql import (
    CUTOFF,
    TERMINAL_STATES_SQL,
    LAST_ERROR,
    LAST_RUN,
    AS_OF_TIMESTAMP,
    OPEN_STATES_SQL,
    RUN_FIELDS,
    checked,
    latest_records,
    seconds,
)

_SUCCEEDED_OR_FAILED_RUNS = """(
    SELECT *, job_state = 'FAILED' AS failed, lag(job_state = 'FAILED') OVER job AS after_failure,
           lead(started_on) OVER job AS next_start, row_number() OVER job AS run_no
    FROM job_runs WHERE started_on IS NOT NULL AND job_state IN ('SUCCEEDED', 'FAILED')
    WINDOW job AS (PARTITION BY job_name ORDER BY started_on, job_run_id)
)"""


def _column_name_if_mismatched(name: str) -> str:
    has_violation = (
        "false" if name.startswith("job_") else f"contains(violations, '{name}')"
    )
    return f"CASE WHEN stored.{name} IS DISTINCT FROM record.{name} OR {has_violation} THEN '{name}' END"


_MISMATCHED_COLUMNS = ", ".join(
    map(_column_name_if_mismatched, sorted(RUN_FIELDS.replace(",", " ").split()))
)

RECONCILE_RUN_TABLE = f"""
SELECT job_run_id, CASE WHEN id IS NULL THEN 'missing' WHEN record_id IS NULL THEN 'orphan' ELSE 'stale' END AS finding,
       CASE WHEN finding = 'stale' THEN concat_ws(',', {_MISMATCHED_COLUMNS}) END AS differing_fields,
       stored.job_state AS stored_state, record.job_state AS current_state
FROM job_runs stored FULL JOIN {checked(latest_records())} record USING (job_run_id)
WHERE differing_fields IS DISTINCT FROM ''
"""

RUN_TABLE_QUALITY = f"""
SELECT job_name, count(*) AS total_runs, count(*) FILTER (started_on IS NULL) AS no_start,
       count(*) FILTER (started_on > {AS_OF_TIMESTAMP}) AS future_start,
       count(*) FILTER (completed_on < started_on) AS ends_before_start,
       count(*) FILTER (execution_time_seconds < 0) AS negative_duration,
       count(*) FILTER (job_state IN {TERMINAL_STATES_SQL} AND (completed_on IS NULL OR execution_time_seconds IS NULL))
           AS ended_incomplete,
       count(*) FILTER (job_state NOT IN {TERMINAL_STATES_SQL} AND job_state NOT IN {OPEN_STATES_SQL}) AS unknown_state,
       count(*) FILTER (job_state = 'FAILED' AND coalesce(error_message, '') = '') AS failed_without_error
FROM job_runs GROUP BY job_name
"""

RECORDING_LAG = f"""
SELECT completed_on::DATE AS completed_date, count(*) AS completed_runs,
       count(*) FILTER (recorded_at > completed_on + INTERVAL 5 MINUTES) AS late_runs,
       count(*) FILTER ((recorded_at - INTERVAL 7 HOURS)::DATE > (completed_on - INTERVAL 7 HOURS)::DATE)
           AS missed_report,
       max({seconds("completed_on", "recorded_at")}) AS max_lag_seconds
FROM job_runs WHERE completed_on IS NOT NULL GROUP BY ALL
"""

RUN_STATE_HISTORY = """
WITH marked AS (
    SELECT *, [job_name, job_state] IS DISTINCT FROM lag([job_name, job_state]) OVER run AS begins
    FROM (SELECT DISTINCT * FROM run_records WHERE job_run_id IS NOT NULL)
    WINDOW run AS (PARTITION BY job_run_id ORDER BY record_id)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY job_run_id ORDER BY record_id) AS version_no FROM marked
), versions AS (
    SELECT job_run_id, version_no, job_name, job_state, arg_min(observed_at, record_id) AS valid_from,
           count(*) AS record_count
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (record_count), lead(valid_from) OVER (PARTITION BY job_run_id ORDER BY version_no) AS valid_to,
       record_count
FROM versions
"""

JOB_STATUS_BOARD = f"""
WITH marked AS (
    SELECT *, bool_or(job_state = 'SUCCEEDED')
                  OVER (PARTITION BY job_name ORDER BY started_on DESC NULLS LAST, job_run_id DESC) AS made_good
    FROM job_runs
)
SELECT job_name, first(job_run_id ORDER BY started_on DESC NULLS LAST, job_run_id DESC) AS last_run_id,
       {LAST_RUN}, {LAST_ERROR}, max(started_on) FILTER (job_state = 'SUCCEEDED') AS last_success_time,
       count(*) FILTER (job_state = 'FAILED' AND NOT made_good) AS failures_since_success,
       coalesce(max(started_on) >= {CUTOFF}, false) AS in_report
FROM marked GROUP BY job_name
"""

STUCK_RUNS = f"""
SELECT job_run_id, stored.job_name, stored.job_state,
       {seconds("coalesce(stored.started_on, recorded_at)", AS_OF_TIMESTAMP)} AS open_seconds,
       coalesce(timeout_minutes, 2880) AS limit_minutes, record.job_state AS current_state,
       CASE WHEN current_state IS NULL THEN 'unknown' WHEN current_state IN {OPEN_STATES_SQL} THEN 'hung'
            ELSE 'stale_row' END AS verdict
FROM job_runs stored LEFT JOIN {latest_records()} record USING (job_run_id)
WHERE stored.job_state IN {OPEN_STATES_SQL} AND open_seconds > limit_minutes::BIGINT * 60
"""

OVERDUE_JOBS = f"""
WITH gaps AS (
    SELECT *, epoch_us(started_on) - lag(epoch_us(started_on)) OVER (PARTITION BY job_name ORDER BY started_on) AS gap
    FROM (SELECT DISTINCT job_name, started_on FROM job_runs WHERE started_on <= {AS_OF_TIMESTAMP})
)
SELECT job_name, max(started_on) AS last_run_time, median(gap) / 1e6 AS usual_gap_seconds,
       {seconds("max(started_on)", AS_OF_TIMESTAMP)} AS silent_seconds
FROM gaps GROUP BY job_name
HAVING count(*) >= 4 AND epoch_us({AS_OF_TIMESTAMP}) - epoch_us(max(started_on)) > 3 * median(gap)
"""

FAILURE_INCIDENTS = f"""
WITH failures AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY job_name ORDER BY run_no) AS incident
    FROM {_SUCCEEDED_OR_FAILED_RUNS} WHERE failed
)
SELECT job_name, first(job_run_id ORDER BY run_no) AS first_run_id, min(started_on) AS opened_at,
       first(error_message ORDER BY run_no) AS first_error, count(*) AS failed_runs, max(started_on) AS last_failed_at,
       last(next_start ORDER BY run_no) AS recovered_at, {seconds("opened_at", "recovered_at")} AS recovery_seconds
FROM failures GROUP BY job_name, incident
"""

FLAKY_JOBS = f"""
SELECT job_name, count(*) AS decided_runs, count(*) FILTER (failed <> after_failure) AS flips,
       flips / (decided_runs - 1) AS flip_rate,
       count(*) FILTER (after_failure AND failed) / nullif(count(*) FILTER (after_failure), 0) AS fail_after_failure,
       count(*) FILTER (NOT after_failure AND failed) / nullif(count(*) FILTER (NOT after_failure), 0)
           AS fail_after_success
FROM {_SUCCEEDED_OR_FAILED_RUNS} GROUP BY job_name HAVING count(*) >= 2
"""

ERROR_SIGNATURES = rf"""
WITH lowered AS (
    SELECT *, translate(regexp_extract(coalesce(error_message, ''), '^[^\r\n]*'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line
    FROM job_runs WHERE job_state = 'FAILED'
), signed AS (
    SELECT *, trim(regexp_replace(regexp_replace(line, '[0-9]+', '#', 'g'), '[ \t]+', ' ', 'g'), ' ') AS signature,
           count(*) OVER (PARTITION BY signature, job_name) AS job_failures
    FROM lowered
)
SELECT signature, count(*) AS failure_count, count(DISTINCT job_name) AS job_count, min(started_on) AS first_seen,
       max(started_on) AS last_seen, coalesce(first_seen >= {CUTOFF}, false) AS is_new,
       first(job_name ORDER BY job_failures DESC, job_name) AS top_job
FROM signed GROUP BY signature
"""

SHARED_OUTAGES = """
WITH runs AS (
    SELECT job_name, date_trunc('hour', started_on) AS hour_start, job_state = 'FAILED' AS failed
    FROM job_runs WHERE started_on IS NOT NULL
), bad_hours AS (
    SELECT hour_start, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS outage
    FROM runs GROUP BY hour_start
    HAVING count(DISTINCT job_name) FILTER (failed) >= greatest(3, count(DISTINCT job_name) / 2)
)
SELECT min(hour_start) AS outage_start, max(hour_start) + INTERVAL 1 HOUR AS outage_end, count(*) AS total_runs,
       count(*) FILTER (failed) AS failure_count, count(DISTINCT job_name) FILTER (failed) AS failed_jobs
FROM runs JOIN bad_hours USING (hour_start) GROUP BY outage
"""

APPROX_FREQUENT_ERRORS = """
SELECT error_message, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS all_failures
FROM job_runs WHERE job_state = 'FAILED' AND error_message <> ''
GROUP BY error_message QUALIFY estimated_count * 500 > all_failures
"""
