"""DuckDB reference SQL for the lineage queries, using recursive CTEs that traverse one edge per iteration."""

from runledger.queries.common_sql import CUTOFF, latest_records

_RETRY_CHAINS_CTE = f"""
WITH RECURSIVE runs AS {latest_records()}, links AS (
    SELECT retry.job_run_id, retry.previous_run_id
    FROM runs retry JOIN runs tried ON tried.job_run_id = retry.previous_run_id AND tried.attempt < retry.attempt
), chains AS (
    SELECT job_run_id, job_run_id AS first_run_id, 0::BIGINT AS retry_depth FROM runs ANTI JOIN links USING (job_run_id)
    UNION ALL
    SELECT links.job_run_id, first_run_id, retry_depth + 1 FROM chains JOIN links ON previous_run_id = chains.job_run_id
)"""

_EARLIER_PREDECESSORS = """(
    SELECT DISTINCT later.job_run_id AS child, earlier.job_run_id AS parent
    FROM (SELECT job_run_id, started_on, unnest(predecessor_runs) AS named FROM runs) later
    JOIN runs earlier ON earlier.job_run_id = later.named.job_run_id AND earlier.started_on < later.started_on
)"""

RETRY_CHAINS = f"""{_RETRY_CHAINS_CTE}
SELECT job_run_id, job_name, first_run_id, retry_depth, count(*) OVER (PARTITION BY first_run_id) AS chain_runs
FROM runs JOIN chains USING (job_run_id)
"""

RETRY_ADJUSTED_METRICS = f"""{_RETRY_CHAINS_CTE}, outcomes AS (
    SELECT first_run_id AS job_run_id, count(*) - 1 AS retries,
           count(*) FILTER (job_state = 'SUCCEEDED') > 0 AS resolved
    FROM runs JOIN chains USING (job_run_id) GROUP BY first_run_id
)
SELECT job_name, count(*) AS chain_count, sum(retries)::BIGINT AS retry_count,
       count(*) FILTER (job_state = 'SUCCEEDED') AS first_try_successes,
       count(*) FILTER (resolved) - first_try_successes AS recovered_chains,
       count(*) FILTER (NOT resolved) AS unresolved_chains,
       (first_try_successes + recovered_chains) / chain_count * 100 AS eventual_success_rate
FROM runs JOIN outcomes USING (job_run_id) WHERE job_name IS NOT NULL AND started_on >= {CUTOFF} GROUP BY job_name
"""

WORKFLOW_EXECUTIONS = f"""
WITH RECURSIVE runs AS {latest_records()}, named AS (
    SELECT job_run_id, previous_run_id AS other FROM runs
    UNION SELECT job_run_id, unnest(predecessor_runs).job_run_id FROM runs
), links AS (FROM named WHERE other IN (SELECT job_run_id FROM runs)),
edges AS (FROM links UNION SELECT other, job_run_id FROM links), labels AS (
    SELECT job_run_id, job_run_id AS origin FROM runs
    UNION SELECT other, origin FROM labels JOIN edges USING (job_run_id) WHERE origin < other
)
SELECT execution_id, count(*) AS run_count, count(DISTINCT job_name) AS job_count,
       count(*) FILTER (job_state = 'FAILED') AS failure_count,
       min(started_on) AS first_started_on, max(completed_on) AS last_completed_on
FROM runs JOIN (SELECT job_run_id, min(origin) AS execution_id FROM labels GROUP BY ALL) USING (job_run_id) GROUP BY ALL
"""

CRITICAL_PATHS = f"""
WITH RECURSIVE runs AS (
    SELECT *, if(isfinite(execution_time_seconds) AND execution_time_seconds > 0, execution_time_seconds, 0) AS weight
    FROM {latest_records()}
), links AS {_EARLIER_PREDECESSORS}, paths AS (
    SELECT job_run_id, weight AS total, 0::BIGINT AS hops FROM runs
    UNION
    SELECT child, total + weight, hops + 1
    FROM paths JOIN links ON parent = paths.job_run_id JOIN runs ON runs.job_run_id = child
)
SELECT job_run_id, job_name, max(total) AS path_seconds, max(hops) AS upstream_depth
FROM runs JOIN paths USING (job_run_id) GROUP BY ALL
"""

FAILURE_ROOT_CAUSES = f"""
WITH RECURSIVE runs AS (FROM {latest_records()} WHERE job_state = 'FAILED'), links AS {_EARLIER_PREDECESSORS}, paths AS (
    SELECT job_run_id, job_run_id AS root_run_id, job_name AS root_job_name, started_on AS root_start, 0::BIGINT AS hops
    FROM runs WHERE job_run_id NOT IN (SELECT child FROM links)
    UNION SELECT child, root_run_id, root_job_name, root_start, hops + 1 FROM paths JOIN links ON parent = job_run_id
), chosen AS (
    FROM paths QUALIFY row_number() OVER (PARTITION BY job_run_id ORDER BY root_start, root_run_id, hops) = 1
)
SELECT job_run_id, job_name, root_run_id, root_job_name, hops, count(*) OVER (PARTITION BY root_run_id) AS cascade_runs
FROM runs JOIN chosen USING (job_run_id)
"""

JOB_BLAST_RADIUS = f"""
WITH RECURSIVE edges AS (
    SELECT DISTINCT * FROM (SELECT unnest(predecessor_runs).job_name AS parent, job_name AS child FROM {latest_records()})
    WHERE parent <> child
), reach (job_name, dependent, hops) USING KEY (job_name, dependent) AS (
    SELECT parent, child, 1::BIGINT FROM edges
    UNION ALL
    SELECT DISTINCT reach.job_name, child, reach.hops + 1 FROM reach JOIN edges ON parent = reach.dependent
    ANTI JOIN recurring.reach known ON known.job_name = reach.job_name AND known.dependent = child
)
SELECT job_name, count(*) FILTER (hops = 1) AS direct_dependents, count(*) AS all_dependents, max(hops) AS farthest_hops
FROM reach WHERE dependent <> job_name GROUP BY job_name
"""
