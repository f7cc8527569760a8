"""DuckDB reference SQL for the run table queries. Queries that assign new IDs omit ``id``, as its values are arbitrary."""

from runledger.queries.common_sql import (
    ACCEPTED_EVENTS,
    CUTOFF,
    TERMINAL_STATES_SQL,
    EVENTS,
    HAS_KEYS,
    IS_STATE_CHANGE,
    AS_OF_TIMESTAMP,
    RUN_FIELDS,
    ingest_updates,
    checked,
    latest_records,
    upserted_runs,
    with_write_outcomes,
)
from runledger.queries.fields_sql import EXPORTED_RUNS, MAP_RUN_FIELDS

_ACCEPTED_RECORDS = f"(SELECT *, {AS_OF_TIMESTAMP} AS recorded_at FROM {checked(latest_records())} WHERE violations = '')"
_ACCEPTED_EXPORTS = f"""(
    SELECT *, {AS_OF_TIMESTAMP} AS recorded_at FROM {checked(f"({MAP_RUN_FIELDS})")} WHERE violations = '' AND NOT bad_time
    QUALIFY row_number() OVER (PARTITION BY job_run_id ORDER BY export_id DESC) = 1
)"""

RUN_TABLE_SCAN = "SELECT * FROM job_runs"

ENSURE_RUN_TABLE = RUN_TABLE_SCAN

INGEST_FIRST_LOAD = f"SELECT * FROM {ingest_updates()}"

QUARANTINED_EVENTS = f"""
SELECT event_id, received_at, job_name, job_run_id,
       CASE WHEN NOT {HAS_KEYS} THEN 'invalid' WHEN record_id IS NULL THEN 'not_found' ELSE 'refused' END AS reason,
       CASE WHEN reason = 'refused' THEN record.violations END AS violations
FROM {EVENTS} LEFT JOIN {checked(latest_records())} record USING (job_name, job_run_id)
WHERE {IS_STATE_CHANGE} AND (reason <> 'refused' OR record.violations <> '')
"""

STREAM_INGEST = INGEST_FIRST_LOAD

INGEST_EVENT_STREAM = f"SELECT * FROM {upserted_runs(ingest_updates())}"

_LOOSE_RECORDS = f"""(
    SELECT * REPLACE (if(bad_time, NULL, job_state) AS job_state), export_id AS record_id FROM ({MAP_RUN_FIELDS})
)"""

INGEST_LOOSE_RECORDS = (
    f"SELECT * FROM {upserted_runs(ingest_updates(records=_LOOSE_RECORDS))}"
)

INGEST_CUSTOM_MAPPING = rf"""
WITH records AS (
    SELECT export_id AS record_id, run->>'JobName' AS job_name, run->>'Id' AS job_run_id,
           run->>'JobRunState' AS job_state, run->'QueueClass' AS queue, run->'Arguments'->'--mode' AS mode,
           run->>'WorkerType' AS worker
    FROM {EXPORTED_RUNS}
)
SELECT job_name, job_run_id, job_state,
       CASE WHEN json_type(queue) = 'VARCHAR' THEN upper(queue->>'$') END AS queue_class,
       CASE WHEN json_type(mode) = 'VARCHAR' THEN mode->>'$' END AS run_mode,
       CASE WHEN regexp_full_match(worker, 'W\.[0-9]{{1,4}}X') THEN worker[3:-2]::INTEGER END AS worker_size,
       {AS_OF_TIMESTAMP} AS recorded_at
FROM {latest_records("records")} SEMI JOIN {ACCEPTED_EVENTS} USING (job_name, job_run_id)
WHERE length(job_name) <= 255 AND length(job_run_id) <= 255 AND length(job_state) <= 50
"""

REPLAY_EVENTS = f"SELECT * FROM {with_write_outcomes(ingest_updates())}"

BACKFILL_RUN_EXPORTS = f"SELECT * FROM {upserted_runs(_ACCEPTED_EXPORTS)}"

UPSERT_RUNS = f"SELECT * FROM {upserted_runs(_ACCEPTED_RECORDS)}"

STAMP_RECORDED_AT = f"""
SELECT job_run_id, recorded_at, job_run_id IN (SELECT job_run_id FROM {_ACCEPTED_RECORDS}) AS written
FROM ({UPSERT_RUNS})
"""

ASSIGN_RUN_IDS = """
SELECT DISTINCT job_run_id, job_run_id NOT IN (SELECT job_run_id FROM job_runs) AS is_new
FROM run_records WHERE job_run_id IS NOT NULL
"""

EVOLVE_RUN_SCHEMA = f"""
WITH unmapped AS (SELECT * REPLACE (NULL::BIGINT AS allocated_capacity) FROM {latest_records()}), updates AS (
    SELECT record.* REPLACE (stored.allocated_capacity AS allocated_capacity)
    FROM {checked("unmapped")} record LEFT JOIN job_runs stored USING (job_run_id) WHERE violations = ''
)
SELECT {RUN_FIELDS}, {AS_OF_TIMESTAMP} AS recorded_at, attempt, worker_type FROM updates
UNION ALL SELECT {RUN_FIELDS}, recorded_at, NULL, NULL FROM job_runs ANTI JOIN updates USING (job_run_id)
"""

UPSERT_RUN_BATCHES = f"""
WITH winners AS (
    SELECT date_trunc('week', observed_at)::DATE AS week_start, {RUN_FIELDS}, observed_at AS recorded_at
    FROM {checked("run_records")} WHERE violations = ''
    QUALIFY row_number() OVER (PARTITION BY week_start, job_run_id ORDER BY record_id DESC) = 1
)
SELECT winners.*,
       lag(winners.job_state, 1, stored.job_state) OVER (PARTITION BY job_run_id ORDER BY week_start) AS previous_state
FROM winners LEFT JOIN job_runs stored USING (job_run_id)
"""

UPSERT_PARTITIONED_RUNS = f"""
SELECT job_run_id, final.job_name, final.job_state, final.started_on, final.started_on::DATE AS start_date,
       stored.id IS NOT NULL AND stored.started_on::DATE IS DISTINCT FROM start_date AS moved,
       stored.id IS NULL AS inserted
FROM ({UPSERT_RUNS}) final LEFT JOIN job_runs stored USING (job_run_id)
"""

ARCHIVE_OLD_RUNS = f"""
SELECT *, coalesce(started_on, recorded_at) < {CUTOFF} AND job_state IN {TERMINAL_STATES_SQL} AS archived,
       CASE WHEN archived THEN coalesce(started_on, recorded_at)::DATE END AS archive_date
FROM job_runs
"""
