"""Exact order statistics per group.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task's memory.
This module instead counts each distinct value, then computes cumulative counts in sort order.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from runledger.functions.numbers import floor_div
from runledger.operators import ordered
from runledger.operators.groups import GroupStrategy


def build_distribution(
    df: DataFrame, strategy: GroupStrategy, value: Column
) -> GroupedData:
    """Build each group's cumulative distribution of non-null values, for use with this module's aggregates."""
    non_null_values = df.select(*strategy.keys, value.alias("_value")).filter(
        F.col("_value").isNotNull()
    )
    value_counts = non_null_values.groupBy(*strategy.keys, "_value").agg(
        F.count("*").alias("_count")
    )
    measures = {
        "_last_position": ordered.running_sum("_count"),
        "_size": ordered.group_sum("_count"),
    }
    return strategy.scan(value_counts, ["_value"], **measures).groupBy(*strategy.keys)


def size() -> Column:
    """Return the number of non-null values in the group."""
    return F.max("_size")


def nearest_rank(percentile: int) -> Column:
    """Return the nearest-rank percentile (rank rounded up), where 0 is the minimum and 100 the maximum."""
    return _value_at(floor_div(F.col("_size") * percentile + 99, 100))


def median() -> Column:
    """Return the exact median, averaging the two middle values if the count is even."""
    count = F.col("_size")
    return (
        _value_at(floor_div(count + 1, 2)) + _value_at(floor_div(count, 2) + 1)
    ) * F.lit(Decimal("0.5"))


def _value_at(position: Column) -> Column:
    return F.min(F.when(F.col("_last_position") >= position, F.col("_value")))
