"""Run and job lineage, derived from retries and upstream triggers.

All queries use each run's current record. Edges to unknown runs are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.numbers import finite_or_null, percentage
from runledger.functions.runs import RUN_ORDER, failed, succeeded
from runledger.operators import graphs
from runledger.operators.joins import join_lookup
from runledger.operators.latest import get_current_records
from runledger.operators.mapping import RUN_ID
from runledger.operators.metrics import ReportWindow
from runledger.sources.scratch import materialize


def retry_chains(records: DataFrame) -> DataFrame:
    """Return each run's first attempt, retry depth and retry chain size."""
    runs = _materialize_current_runs(records, "job_name", "attempt", "previous_run_id")
    retries = _resolve_retries(runs)
    # Compute chain sizes from the small set of retries only; every other run is a chain of size one.
    chain_sizes = retries.groupBy("first_run_id").agg(
        (F.count("*") + 1).alias("chain_runs")
    )
    first_attempts = chain_sizes.withColumnRenamed("first_run_id", RUN_ID)
    chain_members = join_lookup(retries, chain_sizes, ["first_run_id"]).unionByName(
        first_attempts, allowMissingColumns=True
    )
    return runs.join(chain_members, RUN_ID, "left").select(
        RUN_ID,
        "job_name",
        F.coalesce("first_run_id", RUN_ID).alias("first_run_id"),
        F.zeroifnull("retry_depth").alias("retry_depth"),
        F.coalesce("chain_runs", F.lit(1)).alias("chain_runs"),
    )


def retry_adjusted_metrics(records: DataFrame, window: ReportWindow) -> DataFrame:
    """Compute per-job outcomes for retry chains started in the report window, counting each chain once."""
    runs = _materialize_current_runs(
        records, "job_name", "job_state", "started_on", "attempt", "previous_run_id"
    )
    is_first_attempt = F.col("first_run_id").isNull()
    chains = (
        runs.filter(window.covers() | F.col("previous_run_id").isNotNull())
        .join(_resolve_retries(runs), RUN_ID, "left")
        .filter(~is_first_attempt | window.covers())
        .groupBy(F.coalesce("first_run_id", RUN_ID))
        .agg(
            F.max(F.when(is_first_attempt, F.col("job_name"))).alias("job_name"),
            F.count_if(~is_first_attempt).alias("retries"),
            F.min(F.when(succeeded(), F.zeroifnull("retry_depth"))).alias(
                "success_depth"
            ),
        )
    )
    success_depth = F.col("success_depth")
    return (
        chains.filter(F.col("job_name").isNotNull())
        .groupBy("job_name")
        .agg(
            F.count("*").alias("chain_count"),
            F.sum("retries").alias("retry_count"),
            F.count_if(success_depth == 0).alias("first_try_successes"),
            F.count_if(success_depth > 0).alias("recovered_chains"),
            F.count_if(success_depth.isNull()).alias("unresolved_chains"),
            percentage(F.count(success_depth), F.count("*")).alias(
                "eventual_success_rate"
            ),
        )
    )


def workflow_executions(records: DataFrame) -> DataFrame:
    """Summarize each connected component of the trigger and retry graph, identified by its smallest run id."""
    runs = _materialize_current_runs(
        records,
        "job_name",
        "job_state",
        "started_on",
        "completed_on",
        "previous_run_id",
        "upstream",
    )
    parent_ids = F.concat(F.array("previous_run_id"), F.coalesce("upstream", F.array()))
    components = graphs.connected_components(
        _build_parent_edges(runs, parent_ids)
    ).withColumnRenamed("node", RUN_ID)
    executions = runs.join(components, RUN_ID, "left").groupBy(
        F.coalesce("component", RUN_ID).alias("component")
    )
    return executions.agg(
        F.min(RUN_ID).alias("execution_id"),
        F.count("*").alias("run_count"),
        F.count_distinct("job_name").alias("job_count"),
        F.count_if(failed()).alias("failure_count"),
        F.min("started_on").alias("first_started_on"),
        F.max("completed_on").alias("last_completed_on"),
    ).drop("component")


def critical_paths(records: DataFrame) -> DataFrame:
    """Compute the maximum total execution time and the maximum depth over all upstream paths ending at each run."""

    def build_path_struct(seconds: Column, depth: Column) -> Column:
        return F.struct(seconds.alias("seconds"), depth.cast("bigint").alias("depth"))

    runs = _materialize_current_runs(
        records, "job_name", "started_on", "execution_time_seconds", "upstream"
    )
    weight = F.greatest(finite_or_null(F.col("execution_time_seconds")), F.lit(0.0))
    edges = materialize(
        _build_parent_edges(
            runs, F.col("upstream"), weight.alias("weight"), earlier_by="started_on"
        )
    )
    weighted_edges = edges.select(
        "node", "parent", build_path_struct(F.col("weight"), F.lit(1)).alias("value")
    )
    longest_paths = graphs.best_paths(
        _add_root_terms(weighted_edges, runs, build_path_struct(weight, F.lit(0))),
        extend=lambda path, edge: build_path_struct(
            path["seconds"] + edge["seconds"], path["depth"] + edge["depth"]
        ),
        best=lambda path: build_path_struct(
            F.max(path["seconds"]), F.max(path["depth"])
        ),
    )
    return runs.join(
        longest_paths.withColumnRenamed("node", RUN_ID), RUN_ID, "left"
    ).select(
        RUN_ID,
        "job_name",
        F.coalesce("value.seconds", weight).alias("path_seconds"),
        F.zeroifnull("value.depth").alias("upstream_depth"),
    )


def failure_root_causes(records: DataFrame) -> DataFrame:
    """Trace each failed run to the earliest failure reachable through failed predecessors."""

    def build_cause_struct(root: Column, hops: Column) -> Column:
        return F.struct(root.alias("root"), hops.cast("bigint").alias("hops"))

    failed_runs = _materialize_current_runs(
        records, "job_name", "job_state", "started_on", "upstream"
    ).filter(failed())
    self_as_root = build_cause_struct(F.struct(*RUN_ORDER, "job_name"), F.lit(0))
    edges = materialize(
        _build_parent_edges(failed_runs, F.col("upstream"), earlier_by="started_on")
    )
    causes = graphs.best_paths(
        _add_root_terms(
            edges.withColumn("value", build_cause_struct(F.lit(None), F.lit(1))),
            failed_runs,
            self_as_root,
        ),
        extend=lambda path, edge: build_cause_struct(
            path["root"], path["hops"] + edge["hops"]
        ),
        best=F.min,
    )
    root_cause = F.coalesce("value", self_as_root)
    runs_with_root = materialize(
        failed_runs.join(
            causes.withColumnRenamed("node", RUN_ID), RUN_ID, "left"
        ).select(
            RUN_ID,
            "job_name",
            root_cause["root"][RUN_ID].alias("root_run_id"),
            root_cause["root"]["job_name"].alias("root_job_name"),
            root_cause["hops"].alias("hops"),
        )
    )
    cascade_sizes = runs_with_root.groupBy("root_run_id").agg(
        F.count("*").alias("cascade_runs")
    )
    return join_lookup(runs_with_root, cascade_sizes, ["root_run_id"]).select(
        *runs_with_root.columns, "cascade_runs"
    )


def job_blast_radius(records: DataFrame) -> DataFrame:
    """Return each upstream job's direct and total dependent counts, and the hops to its farthest dependent."""
    records_with_upstream = records.withColumn(
        "upstream_jobs", F.col("predecessor_runs.job_name")
    )
    runs = get_current_records(records_with_upstream, "job_name", "upstream_jobs")
    edges = runs.select(
        F.col("job_name").alias("node"), F.explode("upstream_jobs").alias("parent")
    )
    return (
        graphs.descendant_counts(edges)
        .groupBy(F.col("node").alias("job_name"))
        .agg(
            F.min_by("descendants", "hops").alias("direct_dependents"),
            F.sum("descendants").alias("all_dependents"),
            F.max("hops").cast("bigint").alias("farthest_hops"),
        )
    )


def _materialize_current_runs(records: DataFrame, *columns: str) -> DataFrame:
    """Materialize the given columns of the current records for reuse. ``upstream`` holds the predecessor run ids."""
    return materialize(
        get_current_records(
            records.withColumn("upstream", F.col("predecessor_runs.job_run_id")),
            *columns
        )
    )


def _build_parent_edges(
    runs: DataFrame,
    parent_ids: Column,
    *extra_columns: Column,
    earlier_by: str | None = None
) -> DataFrame:
    """Build edges from each run to its known parents, requiring a strictly lower parent ``earlier_by`` value if set."""
    candidate_edges = runs.withColumn("parent", F.explode(parent_ids)).filter(
        F.col("parent") != F.col(RUN_ID)
    )
    known_runs = runs.select(
        F.col(RUN_ID).alias("parent"), F.col(earlier_by or RUN_ID).alias("parent_value")
    )
    # Both sides read directly from materialized data, so adaptive query execution can split skewed parent keys.
    edges = candidate_edges.join(known_runs, "parent")
    if earlier_by:
        edges = edges.filter(F.col("parent_value") < F.col(earlier_by))
    return edges.select(F.col(RUN_ID).alias("node"), "parent", *extra_columns)


def _add_root_terms(
    edges: DataFrame, runs: DataFrame, initial_value: Column
) -> DataFrame:
    """Add a seed row with ``initial_value`` for each root node, i.e. a parent that has no parent itself."""
    root_nodes = (
        edges.select(F.col("parent").alias("node"))
        .distinct()
        .join(edges, "node", "left_anti")
    )
    root_terms = runs.select(
        F.col(RUN_ID).alias("node"), initial_value.alias("value")
    ).join(root_nodes, "node", "left_semi")
    return edges.unionByName(root_terms, allowMissingColumns=True)


def _resolve_retries(runs: DataFrame) -> DataFrame:
    """Return each retry's ``first_run_id`` and ``retry_depth``. Attempt numbers must increase, preventing cycles."""
    edges = _build_parent_edges(runs, F.array("previous_run_id"), earlier_by="attempt")
    return graphs.find_roots(edges).toDF(RUN_ID, "first_run_id", "retry_depth")
