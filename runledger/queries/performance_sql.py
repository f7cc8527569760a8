"""The duration and capacity queries in DuckDB SQL."""

from runledger.queries.common_sql import AS_OF_TIMESTAMP, RECENT_RUNS, seconds

_TIMED_SUCCESSES = """(
    SELECT *, execution_time_seconds AS duration FROM job_runs
    WHERE job_state = 'SUCCEEDED' AND started_on IS NOT NULL AND execution_time_seconds >= 0
)"""
_ACTIVE_RUNS = "(FROM job_runs WHERE completed_on > started_on)"
_USAGE = "greatest(coalesce(dpu_seconds, execution_time_seconds::DECIMAL(24, 2) * max_capacity), 0)"

DURATION_PERCENTILES = f"""
WITH jobs AS (
    SELECT job_name, count(*) AS n, list(execution_time_seconds ORDER BY execution_time_seconds) AS durations
    FROM {RECENT_RUNS} WHERE execution_time_seconds IS NOT NULL GROUP BY job_name
)
SELECT job_name, n AS timed_runs, durations[1] AS min_seconds, durations[ceil(n * 0.5)::BIGINT] AS p50,
       durations[ceil(n * 0.9)::BIGINT] AS p90, durations[ceil(n * 0.99)::BIGINT] AS p99, durations[n] AS max_seconds
FROM jobs
"""

DURATION_OUTLIERS = f"""
WITH centred AS (
    SELECT *, (duration * 100)::BIGINT AS hundredths, median(hundredths) OVER (PARTITION BY job_name) AS centre
    FROM {_TIMED_SUCCESSES} QUALIFY count(*) OVER (PARTITION BY job_name) >= 10
), spread AS (SELECT *, median(abs(hundredths - centre)) OVER (PARTITION BY job_name) AS deviation FROM centred)
SELECT job_run_id, job_name, execution_time_seconds, centre / 100 AS median_seconds, deviation / 100 AS mad_seconds,
       (hundredths - centre) / 100 / mad_seconds AS score
FROM spread WHERE deviation > 0 AND abs(hundredths - centre) > 6 * deviation
"""

SLOW_RUN_ALERTS = f"""
SELECT job_run_id, job_name, started_on, execution_time_seconds, count(*) OVER recent AS baseline_runs,
       (sum(duration) OVER recent)::DOUBLE / baseline_runs AS baseline_seconds, duration / baseline_seconds AS slowdown
FROM {_TIMED_SUCCESSES}
WINDOW recent AS (PARTITION BY job_name ORDER BY started_on, job_run_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_runs >= 5 AND baseline_seconds > 0 AND duration * baseline_runs > 2 * sum(duration) OVER recent
"""

DURATION_TRENDS = f"""
SELECT job_name, count(*) AS fitted_runs, regr_slope(y, x) AS seconds_per_day, regr_intercept(y, x) AS seconds_now,
       CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM (SELECT *, {seconds(AS_OF_TIMESTAMP, "started_on")} / 86400 AS x, duration::DOUBLE AS y FROM {_TIMED_SUCCESSES})
GROUP BY job_name HAVING count(*) >= 5 AND count(DISTINCT started_on) >= 2
"""

CAPACITY_USAGE_ROLLUP = f"""
SELECT ['job_day', 'job', 'day', 'all'][1 + grouping(job_name, start_date)] AS grain, job_name, start_date,
       count(*) AS total_runs, count(*) FILTER (dpu_seconds IS NULL) AS unmetered_runs,
       sum(used)::DECIMAL(38, 4) AS used_dpu_seconds,
       coalesce(sum(used) FILTER (job_state = 'FAILED'), 0)::DECIMAL(38, 4) AS failed_dpu_seconds
FROM (SELECT *, started_on::DATE AS start_date, {_USAGE} AS used FROM job_runs)
GROUP BY CUBE (job_name, start_date) HAVING count(*) > 0
"""

COSTLIEST_JOBS = f"""
WITH jobs AS (SELECT job_name, sum({_USAGE})::DECIMAL(38, 4) AS used_dpu_seconds FROM {RECENT_RUNS} GROUP BY job_name)
SELECT *, row_number() OVER ranking AS cost_rank,
       used_dpu_seconds::DOUBLE / nullif(sum(used_dpu_seconds) OVER (), 0)::DOUBLE AS usage_share,
       (sum(used_dpu_seconds) OVER ranking)::DOUBLE / nullif(sum(used_dpu_seconds) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM jobs WINDOW ranking AS (ORDER BY used_dpu_seconds DESC, job_name)
"""

HOURLY_CAPACITY_LOAD = f"""
WITH hours AS (
    SELECT *, unnest(range(date_trunc('hour', started_on), completed_on, INTERVAL 1 HOUR)) AS hour_start
    FROM {_ACTIVE_RUNS}
), parts AS (
    SELECT *, epoch_us(least(completed_on, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(started_on, hour_start))
                  AS micros
    FROM hours
)
SELECT hour_start, count(*) AS active_runs, count(DISTINCT job_name) AS active_jobs, sum(micros) / 1e6 AS busy_seconds,
       sum(micros * coalesce(max_capacity, 0))::DOUBLE / 3.6e9 AS mean_capacity
FROM parts GROUP BY hour_start
"""

PEAK_CONCURRENCY = f"""
WITH days AS (
    SELECT *, unnest(range(date_trunc('day', started_on), completed_on, INTERVAL 24 HOURS)) AS midnight
    FROM {_ACTIVE_RUNS}
), steps AS (
    SELECT midnight, coalesce(max_capacity, 0) AS capacity, unnest([1, -1]) AS step,
           unnest([greatest(started_on, midnight), least(completed_on, midnight + INTERVAL 24 HOURS)]) AS moment
    FROM days
), levels AS (
    SELECT midnight, moment, sum(step) OVER so_far AS running, sum(step * capacity) OVER so_far AS held
    FROM steps WINDOW so_far AS (PARTITION BY midnight ORDER BY moment)
)
SELECT midnight::DATE AS active_date, max(running)::BIGINT AS peak_runs,
       first(moment ORDER BY running DESC, moment) AS peak_at, max(held)::DECIMAL(38, 2) AS peak_capacity
FROM levels WHERE running > 0 GROUP BY midnight
"""

OVERLAPPING_RUNS = f"""
SELECT own.job_run_id, own.job_name, own.started_on, count(*) AS rival_count,
       {seconds("own.started_on", "least(own.completed_on, max(rival.completed_on))")} AS overlap_seconds
FROM {_ACTIVE_RUNS} own JOIN {_ACTIVE_RUNS} rival
  ON rival.job_name = own.job_name AND rival.completed_on > own.started_on
 AND (rival.started_on, rival.job_run_id) < (own.started_on, own.job_run_id)
GROUP BY own.job_run_id, own.job_name, own.started_on, own.completed_on
"""
