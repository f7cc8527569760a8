"""Skew-aware, multi-step transformations per group, such as the median gap between distinct start times.

Non-skewed groups are shuffled once, after which every step is partition-local. Only hot groups, if
any, incur the cost of being redistributed across tasks at every step. Both use the same transformation.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.operators import ordered
from runledger.operators.joins import SkewedRows
from runledger.session import estimate_sort_tasks
from runledger.sources.scratch import materialize


@dataclass(frozen=True)
class GroupStrategy:
    """Window and join operations that depend on whether the groups are hot. Aggregations need no skew handling."""

    keys: list[str]
    are_hot: bool

    def scan(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        **measures: ordered.WindowMeasure
    ) -> DataFrame:
        """Add one column per measure, as :func:`runledger.operators.ordered.scan` does."""
        if self.are_hot:
            return ordered.scan(materialize(rows), self.keys, order_by, **measures)
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        return rows.withColumns(
            {name: measure.over(window) for name, measure in measures.items()}
        )

    def attach(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Inner join a ``lookup`` with at most one row per group. Broadcast it for hot groups, whose count is bounded."""
        return rows.join(
            F.broadcast(materialize(lookup)) if self.are_hot else lookup, self.keys
        )


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupStrategy], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to all groups. It must process each group independently."""
    skew = SkewedRows.measure(rows, keys)
    non_skewed = rows if skew.is_hot is None else rows.filter(~skew.is_hot)
    partitioned = non_skewed.repartition(
        estimate_sort_tasks(rows.sparkSession, skew.count), *keys
    )
    result = transform(partitioned, GroupStrategy(list(keys), are_hot=False))
    if skew.is_hot is None:
        return result
    return result.unionByName(
        transform(rows.filter(skew.is_hot), GroupStrategy(list(keys), are_hot=True))
    )
