"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using only column expressions.

A row's shard is computed from its key and the shard count, with no lookup table. When shards are
added, a row either stays in place or moves to a new shard, and the minimum number of rows move.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from runledger.llm.documents import unique_column_name
from runledger.operators.joins import broadcast_if_small
from runledger.session import get_shuffle_partitions
from runledger.sources.scratch import materialize
from runledger.sources.sinks import write_table
from runledger.sources.tables import read_or_empty

# The multiplier of the paper's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = 2**32 - 1
# A key jumps about ln(num_shards) times. Even for 2^31 shards, the probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128
_LANES_PER_TASK = 4


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard id for a 64-bit ``key``, exactly matching the reference implementation."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"The number of shards must be a positive 32-bit integer, not {num_shards}"
        )

    def build_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_lcg_state(state["high"], state["low"])
        target = F.floor(
            (state["target"] + 1) * (F.lit(2.0**31) / (F.shiftright(high, 1) + 1))
        )
        return F.when(
            state["target"] < num_shards,
            build_state(high, low, state["target"], target),
        ).otherwise(state)

    zero = F.lit(0).cast("bigint")
    initial_state = build_state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_BITS_MASK), zero, zero
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), min(num_shards, _MAX_JUMPS)), initial_state, jump
    )["shard"].cast("int")


def compute_shard_id(df: DataFrame, num_shards: int, key_col: str = "doc_id") -> Column:
    """Return the shard id for each row of ``df``. ``key_col`` may have any atomic type; nulls map to one shard."""
    is_integer = isinstance(df.select(key_col).schema[0].dataType, IntegralType)
    return jump_hash(
        F.xxhash64(F.col(key_col).cast("bigint") if is_integer else key_col), num_shards
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key_col: str = "doc_id",
    content_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots follow a deterministic pseudo-random order based on a hash of ``key_col`` and ``content_cols``.
    That hash also salts each shard into buckets (lanes), which are numbered independently and offset by
    cumulative row counts, so no task has to process a whole shard or all rows of a hot key.

    Duplicate rows get consecutive slots, and null or empty content gets no special treatment. Existing
    ``shard`` and ``slot`` columns are overwritten and all others preserved. Empty input gives empty output.
    """
    salt_col = unique_column_name(df, "lane")
    offset_col = unique_column_name(df, "before")
    sharded_df = df.withColumn("shard", compute_shard_id(df, num_shards, key_col))
    num_salts = -(
        -_LANES_PER_TASK * get_shuffle_partitions(df.sparkSession) // num_shards
    )
    row_hash = F.xxhash64(F.lit("slot"), key_col, *content_cols)
    salted_df = sharded_df.withColumn(salt_col, F.pmod(row_hash, F.lit(num_salts)))

    row_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(salt_col)
    ) - F.col("count")
    offsets_df = materialize(
        salted_df.groupBy("shard", salt_col)
        .count()
        .select("shard", salt_col, row_offset.alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", salt_col).orderBy(row_hash, key_col, *content_cols)
    )
    numbered_df = salted_df.withColumn("slot", row_number).join(
        broadcast_if_small(offsets_df), ["shard", salt_col], "left"
    )
    return numbered_df.withColumn("slot", F.col(offset_col) + F.col("slot") - 1).drop(
        salt_col, offset_col
    )


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    key_col: str = "doc_id",
    content_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new Parquet table partitioned by shard, and read it back."""
    sharded_df = assign_shards(df, num_shards, key_col, content_cols)
    write_table(sharded_df, path, ["shard"])
    return read_or_empty(df.sparkSession, path, sharded_df.schema)


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_num_shards``, with their new ``shard``. Needs no shuffle."""
    if new_num_shards < num_shards:
        raise ValueError("Shards can only be appended")
    return df.withColumn("shard", compute_shard_id(df, new_num_shards, key_col)).filter(
        F.col("shard") >= num_shards
    )


def _next_lcg_state(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``state * multiplier + 1`` modulo 2^64, in 32-bit halves because Spark raises on overflow.

    The multiplier's low half is represented as a negative number, which keeps every product below 2^63.
    """
    multiplier_high = (_LCG_MULTIPLIER >> 32) + 1
    multiplier_low = (_LCG_MULTIPLIER & _LOW_32_BITS_MASK) - 2**32
    next_low = low * multiplier_low + 1
    next_high = (
        F.shiftright(next_low, 32)
        + (high * multiplier_low).bitwiseAND(_LOW_32_BITS_MASK)
        + low * multiplier_high
    )
    return next_high.bitwiseAND(_LOW_32_BITS_MASK), next_low.bitwiseAND(
        _LOW_32_BITS_MASK
    )
