"""Tests for versioned tables and the shared directory for intermediate results."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from runledger.operators import joins
from runledger.operators.mapping import RUN_FIELDS, Field
from runledger.sources import files
from runledger.sources.scratch import materialize, shared_folder, stores_result
from runledger.sources.sinks import BatchId, write_table
from runledger.storage import keyed_table
from runledger.storage.dated_run_table import DatePartitionedRunTable
from runledger.storage.keyed_table import KeyedTable
from runledger.storage.run_table import RunTable
from runledger.storage.versions import VersionConflict
from tests.support import (
    crash_at_commit,
    make_df,
    physical_plan,
    collect_sorted,
    count_scanned_rows,
    run,
    make_runs_df,
    utc,
)

SCHEMA = "key INT, value STRING"
REMOVE = "remove"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(spark, str(tmp_path / "table"), ["key"])
    table.create_from(make_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    return table


def apply(table: KeyedTable, model: dict, changes: dict) -> None:
    changes_df = make_df(table.spark, SCHEMA, changes.items())
    is_delete = F.col("value").eqNullSafe(REMOVE)
    table.merge(changes_df.filter(~is_delete), removed=changes_df.filter(is_delete))
    model.update(changes)
    for key in [key for key, value in changes.items() if value == REMOVE]:
        del model[key]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(
            st.sampled_from([None, 1, 2, 3]),
            st.sampled_from([None, "a", "b", REMOVE]),
            min_size=1,
        ),
        min_size=3,
        max_size=5,
    )
)
def test_keyed_table_matches_dict_model(spark, tmp_path_factory, batches):
    table = KeyedTable(spark, str(tmp_path_factory.mktemp("table")), ["key"])
    model = {}
    for batch_index, changes in enumerate(batches):
        apply(table, model, changes)
        if batch_index == 1:
            table.compact()
    assert collect_sorted(table.read()) == collect_sorted(
        make_df(spark, SCHEMA, model.items())
    )


def test_key_lookup_on_large_table_prunes_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 30_000)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    model = {key: f"value {key**3}" for key in range(30_000)}
    table.create_from(make_df(spark, SCHEMA, model.items()))
    apply(
        table,
        model,
        {key: f"changed {key**3}" for key in range(0, 30_000, 5)} | {None: "nobody's"},
    )
    apply(table, model, {1: REMOVE, 10: "last"})
    assert (
        collect_sorted(table.read())
        == collect_sorted(make_df(spark, SCHEMA, model.items()))
        and not table.unused_folders()
    )

    for _ in ("as written", "compacted"):
        matched_df = table.read(
            around=make_df(spark, "key BIGINT", [(1,), (10,), (None,)])
        )
        assert collect_sorted(matched_df) == [(None, "nobody's"), (10, "last")]
        assert (
            count_scanned_rows(table.read(around=make_df(spark, "key INT", [(7,)])))
            < len(model) / 5
        )
        table.compact()

    table.merge(make_df(spark, SCHEMA, []), removed=table.read())
    table.compact()
    assert table.read(around=make_df(spark, "key INT", [(7,)])).isEmpty()


def test_materialized_rows_are_bucketed_in_one_write_without_shuffle(
    spark, tmp_path, monkeypatch
):
    plans = []
    source_path = str(tmp_path / "100% of the runs")

    def write_table_spy(df, *args):
        plans.append(physical_plan(df))
        write_table(df, *args)

    write_table(
        make_runs_df(spark, [run(f"r{i}", "a") for i in range(500)]).coalesce(1),
        source_path,
    )
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 2000)
    monkeypatch.setattr(keyed_table, "write_table", write_table_spy)
    table = RunTable(spark, str(tmp_path / "table"))
    runs_df = spark.read.parquet(source_path)
    table.create_from(runs_df)
    table.upsert_and_log(
        runs_df.withColumn("job_name", F.lit("b")), previous=(), log=materialize
    )
    assert len(plans) == 2 and all(
        "_bucket" in plan and "Exchange" not in plan for plan in plans
    )
    assert collect_sorted(table.read()) == collect_sorted(
        runs_df.withColumn("job_name", F.lit("b"))
    )


def test_high_bucket_count_writes_one_file_per_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 2000)
    monkeypatch.setattr(keyed_table, "MAX_UNGATHERED_BUCKETS", 1)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.create_from(materialize(spark.range(1000, numPartitions=4)))
    bucket_dirs = [Path(file).parent for file in table.read().inputFiles()]
    assert (
        len(bucket_dirs) == len(set(bucket_dirs)) > 1 and table.read().count() == 1000
    )


def test_key_lookup_above_broadcast_threshold_returns_only_matching_rows(
    spark, table, monkeypatch
):
    table.merge(
        make_df(spark, SCHEMA, [(key, "new") for key in (None, *range(2, 1000))])
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    matched_df = table.read(
        around=make_df(spark, "key BIGINT", [(1,), (2,), (2,), (None,), (2**40,)])
    )
    assert collect_sorted(matched_df) == [(None, "new"), (1, "a"), (2, "new")]


def test_reaching_max_change_sets_triggers_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 2)
    for value in "xy":
        table.merge(make_df(spark, SCHEMA, [(2, value)]))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert collect_sorted(table.read()) == [(1, "a"), (2, "y")]
    assert len(table.unused_folders()) == 3


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.merge(make_df(spark, SCHEMA, [(1, "changed")]))
    table.compact()
    assert collect_sorted(snapshot_df) == [(1, "a"), (2, "b")]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(9).select(
        F.col("id").cast("int").alias("key"), F.raise_error("lost").cast("string")
    )
    with pytest.raises(PySparkException):
        table.merge(failing_df.toDF("key", "value"))
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b")]


def test_merge_deduplicates_batches_per_writer(spark, table):
    table.merge(make_df(spark, SCHEMA, [(1, "first")]), BatchId("one", 0))
    table.compact()
    table.merge(make_df(spark, SCHEMA, [(1, "repeat")]), BatchId("one", 0))
    table.merge(make_df(spark, SCHEMA, [(2, "other")]), BatchId("two", 0))
    assert collect_sorted(table.read()) == [(1, "first"), (2, "other")]


def test_create_fails_if_table_or_path_exists(spark, table, tmp_path):
    with pytest.raises(VersionConflict):
        table.create_from(make_df(spark, SCHEMA, []))
    with pytest.raises(PySparkException, match="already exists"):
        write_table(make_df(spark, SCHEMA, []), str(tmp_path))
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b")]


def test_merge_rejects_column_type_change(spark, table):
    with pytest.raises(TypeError, match="value:int into value:string"):
        table.merge(make_df(spark, "key INT, value INT", [(1, 1)]))


def test_concurrent_upsert_raises_conflict_instead_of_reusing_ids(spark, tmp_path):
    slow_writer = RunTable(spark, str(tmp_path))
    fast_writer = RunTable(spark, str(tmp_path))

    def commit_concurrent_upsert(resolved_df):
        fast_writer.upsert(make_runs_df(spark, [run("fast", "a")]))
        return resolved_df

    with pytest.raises(VersionConflict):
        slow_writer.upsert_and_log(
            make_runs_df(spark, [run("slow", "a")]),
            previous=(),
            log=commit_concurrent_upsert,
        )
    assert collect_sorted(slow_writer.read(), "job_run_id") == [("fast",)]


def test_compaction_preserves_duplicates_in_table_without_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 2)
    log_table = KeyedTable(spark, str(tmp_path), keys=[])
    for _ in range(4):
        log_table.merge(make_df(spark, SCHEMA, [(1, "a")]))
    assert collect_sorted(log_table.read()) == [(1, "a")] * 4


def test_partitioned_upsert_moves_runs_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    start_times = [utc(f"2024-01-0{day} 23:00") for day in range(1, 5)]
    table = DatePartitionedRunTable(spark, str(tmp_path))
    existing = {"stays": start_times[0], "moves": start_times[1], "starts": None}
    table.create_from(
        make_runs_df(
            spark, [run(run_id, "a", start=start) for run_id, start in existing.items()]
        )
    )
    files_before = set(table.read().inputFiles())

    updates = {"moves": start_times[2], "starts": start_times[2], "new": start_times[3]}
    result_df = table.upsert(
        make_runs_df(
            spark, [run(run_id, "a", start=start) for run_id, start in updates.items()]
        )
    )

    assert collect_sorted(result_df) == [
        ("moves", True, False),
        ("new", False, True),
        ("starts", True, False),
    ]
    assert dict(collect_sorted(table.read(), "job_run_id", "start_date")) == {
        "stays": date(2024, 1, 1),
        "moves": date(2024, 1, 3),
        "starts": date(2024, 1, 3),
        "new": date(2024, 1, 4),
    }
    unchanged_files = files_before & set(table.read().inputFiles())
    assert [Path(file).parent.name for file in unchanged_files] == [
        "start_date=2024-01-01"
    ]
    assert table.read().count() == spark.read.parquet(f"{tmp_path}/data").count() == 4


@pytest.mark.parametrize("committed", [False, True])
def test_rerun_after_crash_leaves_each_run_in_one_partition(
    spark, tmp_path, monkeypatch, committed
):
    DatePartitionedRunTable(spark, str(tmp_path)).create_from(
        make_runs_df(spark, [run("r1", "a", start=None)])
    )
    with crash_at_commit(1, committed), pytest.raises(OSError, match="crash"):
        DatePartitionedRunTable(spark, str(tmp_path)).upsert(
            make_runs_df(spark, [run("r1", "a")])
        )
    # Simulate a rerun in a new process, which does not own the existing directories and so will not delete them.
    monkeypatch.setattr(files, "_own_folders", set())
    DatePartitionedRunTable(spark, str(tmp_path)).upsert(
        make_runs_df(spark, [run("r1", "a")])
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/data"), "job_run_id", "start_date"
    ) == [("r1", date(2024, 1, 30))]
    assert spark.read.parquet(f"{tmp_path}/retired").count() == 2


def test_partitioned_table_supports_schema_evolution_and_version_retention(
    spark, tmp_path
):
    table = DatePartitionedRunTable(
        spark,
        str(tmp_path),
        RUN_FIELDS.adding(Field("Queue", "queue")),
        retained_versions=1,
    )
    table.create_from(
        make_runs_df(spark, [run("r1", "a"), run("r2", "a", start=None)]).withColumn(
            "attempt", F.lit(3)
        )
    )
    snapshot_df = table.read()
    table.upsert(
        make_runs_df(spark, [run("r1", "a")]).withColumn("queue", F.lit("fast"))
    )
    assert collect_sorted(table.read(), "job_run_id", "attempt", "queue") == [
        ("r1", 3, "fast"),
        ("r2", 3, None),
    ]
    assert snapshot_df.count() == 2


def test_delete_temp_dir_rejects_paths_not_owned_by_process(spark, tmp_path):
    owned_dir = f"{tmp_path}/{files.generate_temp_dir_path(str(tmp_path), 'own-')}"
    for path in (str(tmp_path), f"{owned_dir}/.."):
        with pytest.raises(PermissionError):
            files.delete_temp_dir(spark, path)
    assert tmp_path.exists()


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_stores_result_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    @stores_result
    def double_rows(df, times):
        intermediate_dfs.append(
            double_rows(df, times - 1) if times > 1 else materialize(df)
        )
        return intermediate_dfs[-1].union(intermediate_dfs[-1])

    input_df = materialize(spark.range(3))
    assert double_rows(input_df, 2).count() == 12 and input_df.count() == 3
    assert not any(
        files.exists(spark, file) for df in intermediate_dfs for file in df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
