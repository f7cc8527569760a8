"""DuckDB reference SQL for the event queries. The audit omits ``event_json``, whose formatting is unspecified."""

from runledger.queries.common_sql import (
    ACCEPTED_EVENTS,
    EVENTS,
    HAS_KEYS,
    IS_STATE_CHANGE,
    OPEN_STATE_ORDER,
    checked,
    latest_records,
    seconds,
)

EVENT_SOURCE = f"SELECT * FROM {EVENTS}"

EVENT_PATTERN_FILTER = f"SELECT * FROM {EVENTS} WHERE {IS_STATE_CHANGE}"

EXTRACT_RUN_KEYS = (
    f"SELECT event_id, received_at, job_name, job_run_id FROM ({EVENT_PATTERN_FILTER})"
)

VALIDATE_EVENTS = f"SELECT *, {HAS_KEYS} AS valid FROM ({EXTRACT_RUN_KEYS})"

ENRICH_EVENTS = f"""
SELECT DISTINCT job_name, job_run_id,
       CASE WHEN record_id IS NULL THEN 'not_found' WHEN violations <> '' THEN 'refused' ELSE 'written' END AS outcome,
       job_state, started_on, completed_on
FROM {ACCEPTED_EVENTS} LEFT JOIN {checked(latest_records())} USING (job_name, job_run_id)
"""

INGEST_AUDIT = f"""
SELECT event_id, received_at, job_name, job_run_id,
       CASE WHEN NOT {IS_STATE_CHANGE} THEN 'filtered' WHEN NOT {HAS_KEYS} THEN 'invalid'
            WHEN record_id IS NULL THEN 'not_found' WHEN violations <> '' THEN 'refused' ELSE 'written' END AS outcome,
       CASE WHEN outcome = 'written' THEN job_state END AS written_state
FROM {EVENTS} LEFT JOIN {checked(latest_records())} USING (job_name, job_run_id)
"""

REDRIVE_FAILED_LOOKUPS = f"""
SELECT event_id, received_at, job_name, job_run_id, min(observed_at) AS available_at,
       {seconds("received_at", "min(observed_at)")} AS wait_seconds,
       CASE WHEN min(observed_at) IS NULL THEN 'dead' ELSE 'retry' END AS verdict
FROM {ACCEPTED_EVENTS} LEFT JOIN run_records USING (job_name, job_run_id)
GROUP BY event_id, received_at, job_name, job_run_id
HAVING min(observed_at) IS NULL OR min(observed_at) > received_at
"""

ROUTE_EVENTS_BY_RULE = f"""
SELECT rule_id, event_id, count(*) AS deliveries, min(received_at) AS first_received_at
FROM {EVENTS} JOIN trigger_rules
  ON (sources IS NULL OR list_contains(sources, source))
 AND (detail_types IS NULL OR list_contains(detail_types, detail_type))
 AND (states IS NULL OR list_contains(states, state))
 AND (job_names IS NULL OR list_contains(job_names, job_name))
GROUP BY ALL
"""

EVENT_DELIVERY_QUALITY = f"""
WITH arrivals AS (
    SELECT * EXCLUDE (received_at), min(received_at) AS arrival, count(*) AS copies FROM {ACCEPTED_EVENTS} GROUP BY ALL
), judged AS (
    SELECT *, {seconds("event_time", "arrival")} AS delay,
           EXISTS (FROM arrivals other
                   WHERE other.job_name = own.job_name AND other.job_run_id = own.job_run_id
                     AND other.event_time > own.event_time AND other.arrival < own.arrival) AS overtaken
    FROM arrivals own
)
SELECT account, event_time::DATE AS event_date, sum(copies)::BIGINT AS deliveries, count(*) AS event_count,
       count(*) FILTER (delay > 300) AS late_events, max(delay) AS max_delay_seconds,
       count(*) FILTER (overtaken) AS overtaken_events
FROM judged GROUP BY ALL
"""

STATE_TRANSITIONS = f"""
WITH entered AS (
    SELECT job_name, job_run_id, state, min(event_time) AS entered_at
    FROM {ACCEPTED_EVENTS} WHERE state IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT job_name, state AS from_state, lead(state) OVER run AS to_state,
           {seconds("entered_at", "lead(entered_at) OVER run")} AS stay
    FROM entered WINDOW run AS (PARTITION BY job_name, job_run_id ORDER BY entered_at, {OPEN_STATE_ORDER} NULLS LAST, state)
)
SELECT job_name, from_state, to_state, count(*) AS move_count, avg(stay) AS mean_seconds, max(stay) AS max_seconds
FROM moves WHERE to_state IS NOT NULL GROUP BY ALL
"""

EVENT_RECORD_DISAGREEMENT = f"""
WITH looked_up AS (
    SELECT *, (SELECT max(record_id) FROM run_records record
               WHERE record.job_run_id = event.job_run_id AND observed_at <= received_at) AS record_id
    FROM {ACCEPTED_EVENTS} event
), records AS (SELECT DISTINCT record_id, job_name, job_state, true AS matched FROM run_records)
SELECT received_at::DATE AS received_date, state AS event_state, matched IS NOT NULL AS record_found,
       job_state AS record_state, count(*) AS deliveries, count(DISTINCT job_run_id) AS run_count
FROM looked_up LEFT JOIN records USING (record_id, job_name) GROUP BY ALL
"""
