"""Tests for jump consistent hashing, using a pure Python implementation of the published algorithm."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from runledger.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    compute_shard_id,
    write_shards,
)
from tests.llm.corpus import documents, to_sorted_tuples, edge_case_rows


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference(spark):
    rng = random.Random(0)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *[rng.randrange(-(2**63), 2**63) for _ in range(300)],
    ]
    shard_counts = [1, 2, 40, 41, 1000, 2**31 - 1]
    keys_df = spark.range(1).select(F.explode(F.lit(keys)).alias("key"))
    for key, *shards in keys_df.select(
        "key", *[jump_hash(F.col("key"), count) for count in shard_counts]
    ).collect():
        assert shards == [
            reference_jump_hash(key % 2**64, count) for count in shard_counts
        ]


def test_adding_shard_moves_proportional_rows_to_new_shard_only(spark):
    ids_df = spark.range(41_000).toDF("doc_id")
    transitions = Counter(
        map(
            tuple,
            ids_df.select(
                compute_shard_id(ids_df, 40), compute_shard_id(ids_df, 41)
            ).collect(),
        )
    )
    assert all(new in (old, 40) for old, new in transitions)
    n_moved = sum(count for (_, new), count in transitions.items() if new == 40)
    assert 900 < n_moved < 1100 and all(
        850 < transitions[shard, shard] < 1150 for shard in range(40)
    )
    assert find_rows_to_move(ids_df, 40, 41).count() == n_moved


def test_int_and_bigint_keys_map_to_same_shard(spark):
    bigint_df = spark.range(50).toDF("doc_id")
    int_df = bigint_df.select(F.col("doc_id").cast("int"))
    assert (
        bigint_df.select(compute_shard_id(bigint_df, 7)).collect()
        == int_df.select(compute_shard_id(int_df, 7)).collect()
    )


def test_write_shards_stores_all_rows_in_contiguous_slots(spark, tmp_path, jvm_only):
    hot_key_rows = [(5, f"text {i}") for i in range(200)]
    docs_df = documents(
        spark, edge_case_rows() + hot_key_rows + [(i, "same") for i in range(400)]
    )
    stored_df = write_shards(
        docs_df.withColumn("slot", F.lit("stale")), str(tmp_path / "shards"), 3
    )
    assert to_sorted_tuples(stored_df.select(*docs_df.columns)) == to_sorted_tuples(
        docs_df
    )
    slots_by_shard = defaultdict(list)
    shards_by_doc_id = defaultdict(set)
    for row in stored_df.collect():
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc_id[row.doc_id].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_doc_id.values())
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_slots_are_independent_of_partitioning(spark):
    docs_df = documents(spark, [(i, None) for i in range(200)]).select("doc_id", "text")
    assert to_sorted_tuples(assign_shards(docs_df, 4)) == to_sorted_tuples(
        assign_shards(docs_df.repartition(7), 4)
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"), 4).collect() == []
    )
    with pytest.raises(ValueError):
        jump_hash(F.lit(1), 0)
