"""The report queries in DuckDB SQL."""

from runledger.queries.common_sql import (
    COUNTS,
    CUTOFF,
    LAST_ERROR,
    LAST_RUN,
    MEAN_DURATION,
    AS_OF_TIMESTAMP,
    RANK_ORDER,
    RECENT_RUNS,
    ingest_updates,
    latest_records,
    upserted_runs,
)
from runledger.vocabulary import REPORT_FILE_PREFIX

_WEEK = "INTERVAL 168 HOURS"
_DAILY_REPORT_TIMES = f"(SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-01 07:00:00+00', {AS_OF_TIMESTAMP}, INTERVAL 24 HOURS)) AS due)"
_LABELS = f"'{REPORT_FILE_PREFIX}' || report_date || '.csv' AS csv_name, 'Job run report for ' || report_date AS title"


def _ranked_job_metrics(runs_sql: str) -> str:
    return f"""SELECT *, row_number() OVER (ORDER BY {RANK_ORDER}) AS job_rank
        FROM (SELECT job_name, {COUNTS}, {LAST_RUN}, {MEAN_DURATION}, {LAST_ERROR}
              FROM {runs_sql} WHERE started_on >= {CUTOFF} GROUP BY job_name)"""


def _format_timestamp(column: str) -> str:
    return f"replace(strftime({column}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') || '+00:00'"


def _escape_csv_field(column: str) -> str:
    return rf"""CASE WHEN regexp_matches({column}, '[,"\r\n]') THEN '"' || replace({column}, '"', '""') || '"'
                     ELSE coalesce({column}, '') END"""


JOB_METRICS = _ranked_job_metrics("job_runs")

TRAILING_WINDOW = f"SELECT * FROM {RECENT_RUNS}"

REPORT_COLUMNS = f"SELECT * EXCLUDE (job_rank) FROM ({JOB_METRICS})"

RUNS_PER_JOB = f"SELECT job_name, total_runs FROM ({JOB_METRICS})"

SUCCESSES_PER_JOB = f"SELECT job_name, success_count FROM ({JOB_METRICS})"

FAILURES_PER_JOB = f"SELECT job_name, failure_count FROM ({JOB_METRICS})"

MEAN_DURATION_PER_JOB = (
    f"SELECT job_name, avg_execution_time_seconds FROM ({JOB_METRICS})"
)

LATEST_RUN_PER_JOB = (
    f"SELECT job_name, {LAST_RUN}, {LAST_ERROR} FROM {RECENT_RUNS} GROUP BY job_name"
)

ATTACH_LATEST_RUN = f"""
SELECT job_name, * EXCLUDE (job_name) FROM {RECENT_RUNS} JOIN ({LATEST_RUN_PER_JOB}) USING (job_name)
"""

LAST_FAILURE_PER_JOB = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY started_on DESC, job_run_id DESC) AS age
    FROM {RECENT_RUNS}
), failures AS (FROM numbered WHERE job_state = 'FAILED' QUALIFY age = min(age) OVER (PARTITION BY job_name))
SELECT job_name, job_run_id AS failed_run_id, started_on AS failed_at, error_message AS last_error_message,
       coalesce(age > 1, false) AS superseded
FROM (SELECT DISTINCT job_name FROM numbered) LEFT JOIN failures USING (job_name)
"""

RANK_JOBS = f"SELECT job_name, failure_count, total_runs, job_rank FROM ({JOB_METRICS})"

TOP_FAILED_JOBS = f"""
SELECT job_rank, job_name, total_runs, success_count, failure_count, last_run_state
FROM ({JOB_METRICS}) WHERE job_rank <= 5
"""

RECENTLY_RECORDED_RUNS = """
SELECT row_number() OVER (ORDER BY recorded_at DESC, job_run_id DESC) AS recency_rank, *
FROM job_runs QUALIFY recency_rank <= 5
"""

OVERALL_TOTALS = f"""
SELECT total_runs AS all_runs, success_count AS all_successes, failure_count AS all_failures
FROM (SELECT {COUNTS} FROM {RECENT_RUNS})
"""

OVERALL_SUCCESS_RATE = f"""
SELECT coalesce(all_successes / nullif(all_runs, 0) * 100, 0) AS success_rate FROM ({OVERALL_TOTALS})
"""

DISTINCT_JOBS = f"SELECT count(DISTINCT job_name) AS distinct_jobs FROM {RECENT_RUNS}"

REPORT_DIGEST = f"""
SELECT *, printf('%.1f%%', success_rate) AS success_rate_text, {_LABELS}
FROM (SELECT DATE '2024-01-31' AS report_date), ({TOP_FAILED_JOBS}), ({OVERALL_TOTALS}), ({DISTINCT_JOBS}),
     ({OVERALL_SUCCESS_RATE})
"""

FORMAT_RUN_TIME = f"SELECT job_run_id, {_format_timestamp('started_on')} AS started_on_text FROM job_runs"

FORMAT_SUCCESS_RATE = f"""
SELECT job_name, printf('%.1f%%', success_count / total_runs * 100) AS success_rate_text FROM ({JOB_METRICS})
"""

REPORT_LABELS = f"""
SELECT DISTINCT (started_on + INTERVAL 17 HOURS)::DATE AS report_date, {_LABELS}
FROM job_runs WHERE started_on IS NOT NULL
"""

DAILY_REPORT = REPORT_DIGEST

PUBLISH_DAILY_REPORT = (
    f"SELECT DATE '2024-01-31' AS report_date, * FROM ({JOB_METRICS})"
)

DAILY_REPORT_CSV = f"""
SELECT job_rank AS record_no,
       concat_ws(',', {_escape_csv_field("job_name")}, total_runs, success_count, failure_count, {_escape_csv_field("last_run_state")},
                 {_format_timestamp("last_run_time")}, coalesce(avg_execution_time_seconds::VARCHAR, ''),
                 {_escape_csv_field("last_error_message")}) AS csv_record
FROM ({JOB_METRICS})
UNION ALL
SELECT 0, 'job_name,total_runs,success_count,failure_count,last_run_state,last_run_time,'
          || 'avg_execution_time_seconds,last_error_message'
WHERE EXISTS {RECENT_RUNS}
"""

METRICS_CSV_EXPORT = f"""
SELECT * REPLACE (nullif(job_name, '') AS job_name, nullif(last_run_state, '') AS last_run_state,
                  nullif(last_error_message, '') AS last_error_message)
FROM ({JOB_METRICS})
"""

INGEST_THEN_REPORT = _ranked_job_metrics(upserted_runs(ingest_updates()))

SCHEDULED_REPORTS = f"""
WITH jobs AS (
    SELECT fired_at, job_name, {COUNTS}
    FROM (SELECT DISTINCT fired_at FROM report_firings)
    JOIN job_runs ON started_on >= fired_at - {_WEEK} AND started_on < fired_at GROUP BY ALL
), digests AS (
    SELECT fired_at::DATE AS report_date, fired_at, sum(total_runs)::BIGINT AS total_runs,
           sum(success_count)::BIGINT AS success_count, sum(failure_count)::BIGINT AS failure_count,
           sum(jobs.success_count) / sum(jobs.total_runs) * 100 AS success_rate, count(*) AS distinct_jobs,
           first(job_name ORDER BY jobs.failure_count DESC, jobs.total_runs DESC, job_name) AS top_job
    FROM jobs GROUP BY fired_at
)
SELECT * FROM digests QUALIFY fired_at = max(fired_at) OVER (PARTITION BY report_date)
"""

ROLLING_DAILY_METRICS = f"""
WITH candidates AS (
    SELECT *, date_trunc('day', started_on) + to_hours(7 + 24 * unnest(range(9))) AS due FROM job_runs
), jobs AS (
    SELECT due::DATE AS report_date, job_name, {COUNTS}, {LAST_RUN}, {MEAN_DURATION}, {LAST_ERROR}
    FROM candidates WHERE started_on >= due - {_WEEK} AND started_on < due GROUP BY due, job_name
)
SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY {RANK_ORDER}) AS job_rank FROM jobs
"""

REPORTS_AS_KNOWN = f"""
WITH known AS (
    FROM {_DAILY_REPORT_TIMES} JOIN run_records ON observed_at <= due
    QUALIFY row_number() OVER (PARTITION BY due, job_run_id ORDER BY record_id DESC) = 1
)
SELECT due::DATE AS report_date, job_name, {COUNTS},
       count(*) FILTER (job_state IS DISTINCT FROM final_state) AS restated_runs
FROM known JOIN (SELECT job_run_id, job_state AS final_state FROM {latest_records()}) USING (job_run_id)
WHERE job_name IS NOT NULL AND started_on >= due - {_WEEK} GROUP BY ALL
"""

MULTI_WINDOW_METRICS = f"""
WITH covered AS (
    FROM (SELECT unnest([1, 7, 30]) AS window_days)
    LEFT JOIN job_runs ON started_on >= {AS_OF_TIMESTAMP} - to_hours(24 * window_days)
)
SELECT window_days, job_name, count(id) AS total_runs, count(*) FILTER (job_state = 'SUCCEEDED') AS success_count,
       count(*) FILTER (job_state = 'FAILED') AS failure_count,
       coalesce(success_count / nullif(total_runs, 0) * 100, 0) AS success_rate, {MEAN_DURATION}
FROM covered GROUP BY window_days, ROLLUP (job_name) HAVING total_runs > 0 OR grouping(job_name) = 1
"""

WEEK_OVER_WEEK_CHANGES = f"""
WITH prior AS (
    SELECT *, row_number() OVER (ORDER BY {RANK_ORDER}) AS job_rank
    FROM (SELECT job_name, {COUNTS} FROM job_runs
          WHERE started_on >= {CUTOFF} - {_WEEK} AND started_on < {CUTOFF} GROUP BY ALL)
)
SELECT job_name, coalesce(latest.total_runs, 0) AS runs_now, coalesce(prior.total_runs, 0) AS runs_before,
       coalesce(latest.failure_count, 0) AS failures_now, coalesce(prior.failure_count, 0) AS failures_before,
       latest.job_rank AS rank_now, prior.job_rank AS rank_before,
       CASE WHEN runs_before = 0 THEN 'new' WHEN runs_now = 0 THEN 'gone'
            ELSE ['better', 'same', 'worse'][2 + sign(failures_now * runs_before - failures_before * runs_now)]
       END AS trend
FROM ({JOB_METRICS}) latest FULL JOIN prior USING (job_name)
"""

CHRONIC_TOP_FAILURES = f"""
WITH jobs AS (
    SELECT due::DATE AS report_date, job_name, {COUNTS}
    FROM {_DAILY_REPORT_TIMES} JOIN job_runs ON started_on >= due - {_WEEK} AND started_on < due GROUP BY ALL
), listed AS (
    SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY {RANK_ORDER}) AS job_rank
    FROM jobs QUALIFY job_rank <= 5
), stays AS (
    SELECT *, report_date - (row_number() OVER (PARTITION BY job_name ORDER BY report_date))::INTEGER AS stay
    FROM listed
)
SELECT job_name, count(*) AS days_listed, min(report_date) AS first_listed, max(report_date) AS last_listed,
       min(job_rank) AS best_rank, list_max(map_values(histogram(stay)))::BIGINT AS longest_stay
FROM stays GROUP BY job_name
"""
