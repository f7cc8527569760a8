"""Skew-aware joins that check a DataFrame's size before broadcasting it."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.session import get_shuffle_partitions

BROADCAST_BYTES = 64 * 1024 * 1024
MAX_HOT_KEYS = 8192
_ROW_OVERHEAD_BYTES = 32
_SAMPLES_PER_HOT_KEY = 64
_SIEVE_SLOTS = 1 << 20
_SIEVE_BITS_PER_KEY = 3


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` and return whether their estimated size is within the broadcast threshold."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough; otherwise let Spark shuffle both sides."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Inner or left join on null-safe key equality and an optional extra ``condition``."""
    aliases = {key: f"_right_{key}" for key in keys}
    keys_equal = reduce(
        operator.and_,
        [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()],
    )
    join_condition = keys_equal if condition is None else keys_equal & condition
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free prefilter to apply to a large table before joining it with ``keys``.

    The filter is a broadcast semi-join. If ``keys`` is too large to broadcast, it is a no-op and
    the downstream join does the filtering.
    """
    if not fits_broadcast(keys):
        return lambda rows: rows
    return lambda rows: join_null_safe(
        rows, F.broadcast(keys), keys.columns, "left_semi"
    )


def build_bloom_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a :func:`key_filter` that falls back to a Bloom filter if ``keys`` is too large to broadcast.

    The Bloom filter has a bounded size and drops most non-matching rows, but allows false positives.
    Key values are hashed, so the key columns must have the same types on both sides.
    """
    if fits_broadcast(keys):
        return lambda rows: join_null_safe(
            rows, F.broadcast(keys), keys.columns, "left_semi"
        )

    def hash_bucket(seed: int, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), *keys.columns), F.lit(num_buckets)).cast(
            "int"
        )

    one = F.lit(1).cast("bigint")
    slot = hash_bucket(-1, _SIEVE_SLOTS)
    bit_masks = [
        F.call_function("shiftleft", one, hash_bucket(seed, 64))
        for seed in range(_SIEVE_BITS_PER_KEY)
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = keys.groupBy(slot.alias("_slot")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    might_contain = (slot == F.col("_slot")) & (
        key_mask.bitwiseAND(F.col("_bits")) == key_mask
    )
    return lambda rows: rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def get_time_bounds(rows: DataFrame, time_column: str) -> list[Column]:
    """Return the minimum and maximum of ``time_column`` as literals, which scans can use for file skipping."""
    micros = F.unix_micros(time_column)
    return [
        F.timestamp_micros(F.lit(bound))
        for bound in rows.agg(F.min(micros), F.max(micros)).first()
    ]


def within_time_bounds(rows: DataFrame, time_column: str) -> Column:
    """Return a predicate for timestamps that are null or within the :func:`get_time_bounds` range of ``rows``."""
    return (
        F.col(time_column).between(*get_time_bounds(rows, time_column))
        | F.col(time_column).isNull()
    )


def upsert_rows(rows: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``rows`` by key. Columns missing from either side are filled with null."""
    unchanged = join_null_safe(rows, updates.select(*keys), keys, "left_anti")
    return unchanged.unionByName(updates, allowMissingColumns=True)


@dataclass(frozen=True)
class SkewedRows:
    """A DataFrame to be joined on ``keys``, with its row count and hot-key predicate.

    A key is hot if its rows alone exceed an average shuffle partition. Adaptive query execution splits
    skewed partitions only when neither side of the join is an aggregate and no downstream operator needs
    the same partitioning, which rules out most per-job and per-run lookups.
    """

    rows: DataFrame
    keys: list[str]
    count: int
    is_hot: Column | None

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> "SkewedRows":
        """Count ``rows`` and detect hot keys from a bounded sample. Detection affects performance only."""
        row_count = rows.count()
        if not row_count:
            return cls(rows, list(keys), row_count, None)

        limit = min(get_shuffle_partitions(rows.sparkSession), MAX_HOT_KEYS)
        key_hash = F.xxhash64(*keys)
        sample = rows.select(*keys).sample(
            fraction=min(limit * _SAMPLES_PER_HOT_KEY / row_count, 1.0), seed=0
        )
        hot_key_counts = (
            sample.groupBy(key_hash)
            .count()
            .filter(F.col("count") > _SAMPLES_PER_HOT_KEY)
        )
        hot_hashes = [
            row[0] for row in hot_key_counts.orderBy(F.desc("count")).head(limit)
        ]
        return cls(
            rows,
            list(keys),
            row_count,
            key_hash.isin(hot_hashes) if hot_hashes else None,
        )

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join with a ``lookup`` that has one row per key, or a small fixed number.

        Hot keys avoid a shuffle: their lookup rows, covering at most ``MAX_HOT_KEYS`` keys, are
        broadcast. Falls back to salting the hot keys if those rows are too large to broadcast.
        """
        if self.is_hot is None:
            return self.rows.join(lookup, self.keys, how)
        hot_lookup = lookup.filter(self.is_hot)
        if not fits_broadcast(hot_lookup):
            return self.join_many(lookup, how)
        hot_joined = self.rows.filter(self.is_hot).join(
            F.broadcast(hot_lookup), self.keys, how
        )
        return (
            self.rows.filter(~self.is_hot)
            .join(lookup, self.keys, how)
            .unionByName(hot_joined)
        )

    def join_many(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join with any number of ``other`` rows per key.

        Salting spreads a hot key's distinct rows across all tasks; matching ``other`` rows are replicated per salt.
        """
        if self.is_hot is None:
            return self.rows.join(other, self.keys, how)
        num_salts = F.when(
            self.is_hot, get_shuffle_partitions(other.sparkSession)
        ).otherwise(1)
        salted = self.rows.withColumn(
            "_salt", F.pmod(F.xxhash64(*self.rows.columns), num_salts)
        )
        replicated = other.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-aware many-to-one join. See :class:`SkewedRows`."""
    return SkewedRows.measure(rows, keys).join(lookup, how)


def join_lookup_by_size(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join ``lookup`` if it is small, else use :func:`join_lookup`. ``lookup`` should be cheap to scan."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return join_lookup(rows, lookup, keys, how)
