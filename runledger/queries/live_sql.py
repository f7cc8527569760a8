"""DuckDB SQL for the expected contents of each streaming view after all input is processed."""

from runledger.queries.common_sql import (
    ACCEPTED_EVENTS,
    COUNTS,
    CUTOFF,
    TERMINAL_STATES_SQL,
    LAST_ERROR,
    LAST_RUN,
    OPEN_STATES_SQL,
    OPEN_STATE_ORDER,
    latest_records,
    seconds,
)

STREAM_JOB_METRICS = f"""
SELECT job_name, {COUNTS}, {LAST_RUN},
       avg(execution_time_seconds) FILTER (isfinite(execution_time_seconds)) AS avg_execution_time_seconds, {LAST_ERROR}
FROM {latest_records()} WHERE job_name IS NOT NULL AND started_on >= {CUTOFF} GROUP BY job_name
"""

STREAM_EVENT_DEDUP = f"""
SELECT DISTINCT event_id, event_time, account, job_name, job_run_id, state FROM {ACCEPTED_EVENTS}
"""

STREAM_HOURLY_STATE_COUNTS = f"""
SELECT date_trunc('hour', event_time) AS hour_start, state, count(*) AS event_count,
       count(DISTINCT job_name) AS job_count
FROM ({STREAM_EVENT_DEDUP}) GROUP BY ALL
"""

STREAM_RUN_LIFECYCLES = f"""
WITH runs AS (
    SELECT job_name, job_run_id, min(event_time) FILTER (state = 'RUNNING') AS running_at,
           min(event_time) FILTER (state IN {TERMINAL_STATES_SQL}) AS ended_at,
           first(state ORDER BY event_time, state) FILTER (state IN {TERMINAL_STATES_SQL}) AS end_state
    FROM {ACCEPTED_EVENTS} GROUP BY ALL
)
SELECT *, {seconds("running_at", "ended_at")} AS elapsed_seconds,
       (coalesce(ended_at, (SELECT max(event_time) FROM {ACCEPTED_EVENTS})) > running_at + INTERVAL 2 HOURS) IS TRUE
           AS overdue
FROM runs WHERE running_at IS NOT NULL OR ended_at IS NOT NULL
"""

STREAM_FAILURE_RATE_ALERTS = f"""
WITH windows AS (
    SELECT *, date_trunc('hour', event_time) - to_hours(unnest(range(6))) AS window_start
    FROM ({STREAM_EVENT_DEDUP}) WHERE state IN {TERMINAL_STATES_SQL}
)
SELECT job_name, window_start, window_start + INTERVAL 6 HOURS AS window_end, count(*) AS ended_count,
       count(*) FILTER (state = 'FAILED') AS failure_count, failure_count / ended_count AS failure_share
FROM windows GROUP BY job_name, window_start HAVING failure_count >= 3 AND 2 * failure_count >= ended_count
"""

STREAM_FAILURE_BURSTS = f"""
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY job_name ORDER BY event_time) + INTERVAL 30 MINUTES
                  AS begins
    FROM {ACCEPTED_EVENTS} WHERE state = 'FAILED'
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY job_name ORDER BY event_time) AS burst FROM marked
)
SELECT job_name, min(event_time) AS first_failed_at, max(event_time) AS last_failed_at,
       count(DISTINCT job_run_id) AS failed_runs
FROM numbered GROUP BY job_name, burst
"""

STREAM_ACTIVE_RUNS = f"""
SELECT job_name, job_run_id, last(state ORDER BY event_time, {OPEN_STATE_ORDER}) AS state,
       min(event_time) AS open_since, max(event_time) AS last_event_at
FROM {ACCEPTED_EVENTS} ANTI JOIN (FROM {ACCEPTED_EVENTS} WHERE state IN {TERMINAL_STATES_SQL}) USING (job_name, job_run_id)
WHERE state IN {OPEN_STATES_SQL} GROUP BY job_name, job_run_id
"""
