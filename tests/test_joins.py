"""Tests for skew-aware joins and broadcast size checks."""

import pytest
from pyspark.sql import functions as F

from runledger.operators import joins
from tests.support import make_df, physical_plan, collect_sorted

NO_JOIN_OPTIMIZATION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def facts(spark, settings):
    settings(NO_JOIN_OPTIMIZATION_CONF)
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(9000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_with_hot_and_null_keys_is_correct_and_balanced(spark, facts, how):
    lookup = spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    joined = joins.join_lookup(facts, lookup, ["key"], how)
    assert collect_sorted(joined) == collect_sorted(facts.join(lookup, "key", how))
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1000
    )


def test_lookup_join_does_not_broadcast_oversized_hot_key_rows(
    spark, facts, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    lookup = make_df(spark, "key BIGINT, text STRING", [(0, "x" * 2000), (1, "y")])
    joined = joins.join_lookup(facts, lookup, ["key"], "left")
    assert "Broadcast" not in physical_plan(joined)
    assert collect_sorted(joined) == collect_sorted(facts.join(lookup, "key", "left"))


def test_many_to_many_join_with_hot_key_is_correct_and_balanced(spark, facts):
    right_df = spark.range(30).select(
        (F.col("id") % 3).alias("key"), F.col("id").alias("partner")
    )
    joined = joins.SkewedRows.measure(facts, ["key"]).join_many(right_df)
    assert collect_sorted(joined) == collect_sorted(facts.join(right_df, "key"))
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < joined.count() / 2
    )


def test_left_join_without_hot_keys_keeps_unmatched_rows(spark):
    left = joins.SkewedRows.measure(make_df(spark, "key INT", [(1,), (2,)]), ["key"])
    right_df = make_df(spark, "key INT, partner STRING", [(1, "a"), (1, "b")])
    assert left.is_hot is None
    assert set(collect_sorted(left.join_many(right_df, "left"))) == {
        (1, "a"),
        (1, "b"),
        (2, None),
    }


def test_key_filter_keeps_matching_rows_without_shuffle(spark, facts):
    filtered = joins.key_filter(make_df(spark, "key BIGINT", [(7,), (None,)]))(facts)
    assert "hashpartitioning" not in physical_plan(filtered)
    assert collect_sorted(filtered) == collect_sorted(
        facts.filter("key = 7 OR key IS NULL")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, facts, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "_SIEVE_SLOTS", 8)
    expected = facts.filter("key < 50 OR key IS NULL")
    filtered = joins.build_bloom_key_filter(expected.select("key"))(facts)
    assert collect_sorted(filtered.filter("key < 50 OR key IS NULL")) == collect_sorted(
        expected
    )
    assert filtered.filter("key >= 50").count() < facts.filter("key >= 50").count() / 10


def test_broadcast_is_skipped_above_size_limit(spark, facts, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    wide_df = make_df(spark, "key BIGINT, text STRING", [(1, "x" * 2000)])
    assert "Broadcast" not in physical_plan(
        facts.join(joins.broadcast_if_small(wide_df), "key")
    )
    assert "Broadcast" in physical_plan(
        facts.join(joins.broadcast_if_small(wide_df.select("key")), "key")
    )
    assert joins.key_filter(facts.select("key"))(facts) is facts


def test_upsert_replaces_rows_by_key_including_nulls(spark):
    target = make_df(
        spark, "key INT, value STRING", [(1, "old"), (2, "old"), (None, "old")]
    )
    changes = make_df(
        spark, "key INT, value STRING", [(2, None), (3, "new"), (None, "new")]
    )
    assert dict(collect_sorted(joins.upsert_rows(target, changes, ["key"]))) == {
        1: "old",
        2: None,
        3: "new",
        None: "new",
    }
