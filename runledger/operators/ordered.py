"""Window functions that scale to large or skewed groups.

``Window.partitionBy(job)`` processes all runs of a job in one task, and an unpartitioned window
does so for the whole dataset. :func:`scan` gives the same results while distributing each group:

1. A bounded sample identifies large groups and the boundaries that split them into even slices.
2. The window function is evaluated on each slice independently. This is the only full shuffle.
3. For split groups, one summary row per slice provides the contribution of the other
   slices. There are at most two such rows per boundary, so they are broadcast.

A row's slice depends only on its values, so task retries are deterministic.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from runledger.functions.times import JSON_TIMESTAMP_OPTIONS
from runledger.operators.joins import join_null_safe
from runledger.session import get_shuffle_partitions, estimate_sort_tasks
from runledger.sources.scratch import materialize

MIN_SLICES = 48
MAX_SLICES = 16_000
_SAMPLES_PER_SLICE = 16
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_IDS_PER_TASK = 1 << 33

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice.

    Attributes:
        within_slice: Evaluates the function over the row's own slice only.
        summary: The per-slice aggregate needed to compute results in other slices.
        across_slices: Computes the cross-slice value from the summaries, given a window over the group's slices.
        combine: Merges the ``within_slice`` and ``across_slices`` values. The latter is null for unsplit groups.
    """

    within_slice: Callable[[WindowSpec], Column]
    summary: Column
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the measure as a regular window function, for groups known to be small."""
        return self.combine(self.within_slice(window), F.lit(None))


def position() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_sum(value: Column | str, inclusive: bool = True) -> WindowMeasure:
    """Return the running sum, including the current row if ``inclusive``, or 0 if there are no values."""
    return _running_measure(
        F.sum,
        value,
        inclusive,
        lambda local, offset: F.zeroifnull(local) + F.zeroifnull(offset),
    )


def running_max(value: Column | str, inclusive: bool = True) -> WindowMeasure:
    """Return the running maximum of non-null values, including the current row if ``inclusive``."""
    return _running_measure(F.max, value, inclusive, F.greatest)


def running_min(value: Column | str, inclusive: bool = True) -> WindowMeasure:
    """Return the running minimum of non-null values, including the current row if ``inclusive``."""
    return _running_measure(F.min, value, inclusive, F.least)


def group_sum(value: Column | str) -> WindowMeasure:
    """Return the sum over the row's entire group."""
    return WindowMeasure(
        within_slice=lambda window: F.sum(value).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=F.sum(value),
        across_slices=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda slice_total, group_total: F.coalesce(group_total, slice_total),
    )


def previous(value: Column | str) -> WindowMeasure:
    """Return the previous row's value (``lag``), or null for the first row of a group."""
    return _offset_measure(F.lag, F.max_by, value)


def following(value: Column | str) -> WindowMeasure:
    """Return the next row's value (``lead``), or null for the last row of a group."""
    return _offset_measure(F.lead, F.min_by, value)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and ordered by ``order_by``.

    The sort is ascending with nulls first; negate a numeric column to sort descending. Tied rows cannot be
    split across slices, so use a unique sort key or pre-aggregate duplicates into counts. ``rows`` is
    scanned several times, so materialize it first unless it is read directly from a table.
    """
    row_count = rows.count()
    sliced = _slice(rows, row_count, keys, order_by)
    repartitioned = sliced.repartition(
        estimate_sort_tasks(rows.sparkSession, row_count), *keys, "_slice"
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    windowed = repartitioned.withColumns(
        {name: measure.within_slice(slice_window) for name, measure in measures.items()}
    )
    joined = join_null_safe(
        windowed,
        F.broadcast(_aggregate_other_slices(sliced, keys, measures)),
        [*keys, "_slice"],
        "left",
    )
    results = [
        measure.combine(F.col(name), F.col("_other")[name]).alias(name)
        for name, measure in measures.items()
    ]
    return joined.select(*rows.columns, *results)


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number over a unique sort key. The result is materialized and cheap to reuse.

    Rows are numbered within each partition of a distributed sort, then offset by the preceding partitions' sizes.
    """
    local_index = F.monotonically_increasing_id() % _IDS_PER_TASK
    indexed = materialize(
        rows.orderBy(*order_by).withColumns(
            {"_task": F.spark_partition_id(), "_counter": local_index}
        )
    )
    partition_sizes = dict(indexed.groupBy("_task").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset_array = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")
    return indexed.select(
        *rows.columns,
        (F.get(offset_array, "_task") + F.col("_counter")).alias(output_column),
    )


def _running_measure(
    agg_fn: Callable[..., Column],
    value: Column | str,
    inclusive: bool,
    combine: Callable[..., Column],
) -> WindowMeasure:
    frame = _CUMULATIVE_FRAME if inclusive else _PRECEDING_FRAME
    return WindowMeasure(
        within_slice=lambda window: agg_fn(value).over(window.rowsBetween(*frame)),
        summary=agg_fn(value),
        across_slices=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=combine,
    )


def _offset_measure(
    offset_fn: Callable[..., Column],
    boundary_fn: Callable[..., Column],
    value: Column | str,
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish a null in the adjacent row from no adjacent row in the slice.
    wrapped = F.named_struct(F.lit("value"), value)
    return WindowMeasure(
        within_slice=lambda window: offset_fn(wrapped).over(window),
        summary=boundary_fn(wrapped, "_key"),
        across_slices=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, cross_slice: F.coalesce(local, cross_slice)["value"],
    )


def _aggregate_other_slices(
    sliced: DataFrame, keys: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Compute each measure's cross-slice value for every slice of a split group, as the struct ``_other``."""
    summaries = [measure.summary.alias(name) for name, measure in measures.items()]
    slices = (
        sliced.filter("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(F.max("_key.group").alias("_group"), *summaries)
    )
    group_window = Window.partitionBy("_group", *keys).orderBy("_slice")
    cross_slice_values = [
        measure.across_slices(F.col(name), group_window).alias(name)
        for name, measure in measures.items()
    ]
    return slices.select(*keys, "_slice", F.struct(*cross_slice_values).alias("_other"))


def _slice(
    rows: DataFrame,
    row_count: int,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the sort key (``_key``), a flag for split groups (``_is_cut``) and the slice index (``_slice``)."""
    group_hash = F.xxhash64(*keys) if keys else F.lit(0)
    sort_exprs = [F.col(expr) if isinstance(expr, str) else expr for expr in order_by]
    sort_key = F.struct(
        group_hash.alias("group"),
        *[expr.alias(f"order_{index}") for index, expr in enumerate(sort_exprs)],
    )
    # Match the boundaries' type exactly to avoid casting the key in every comparison.
    key_type = rows.select(sort_key).schema.toNullable()[0].dataType
    keyed = rows.withColumn("_key", sort_key.cast(key_type))

    boundaries_json, boundary_groups = _compute_slice_boundaries(
        keyed.select("_key"), row_count
    )
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(key_type), JSON_TIMESTAMP_OPTIONS
    )
    is_split = F.col("_key.group").isin(sorted(set(boundary_groups)))

    def advance_search(acc: Column, step: Column) -> Column:
        return F.when(
            F.col("_key") >= F.get(boundaries, acc + step - 1), acc + step
        ).otherwise(acc)

    # Binary search for the number of boundaries less than or equal to the row's key.
    steps = [
        1 << power
        for power in reversed(range(max(len(boundary_groups), 1).bit_length()))
    ]
    slice_index = F.when(
        is_split, F.aggregate(F.lit(steps), F.lit(0), advance_search)
    ).otherwise(0)
    return keyed.withColumns({"_is_cut": is_split, "_slice": slice_index})


def _compute_slice_boundaries(
    sort_keys: DataFrame, row_count: int
) -> tuple[str, list[int]]:
    """Return evenly spaced boundary keys for groups larger than a slice, as JSON, and each key's group hash."""
    num_slices = min(
        max(2 * get_shuffle_partitions(sort_keys.sparkSession), MIN_SLICES), MAX_SLICES
    )
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sample = sort_keys.sample(
        fraction=sample_size / max(row_count, sample_size), seed=0
    ).limit(2 * sample_size)

    def is_slice_boundary(key: Column, index: Column) -> Column:
        slice_start = F.get("sample", index - _SAMPLES_PER_SLICE)
        return (index % _SAMPLES_PER_SLICE == 0) & (
            slice_start["group"] == key["group"]
        )

    sorted_sample = sample.agg(F.sort_array(F.collect_list("_key")).alias("sample"))
    boundaries = F.filter("sample", is_slice_boundary)
    return tuple(
        sorted_sample.select(
            F.to_json(boundaries, JSON_TIMESTAMP_OPTIONS), boundaries["group"]
        ).first()
    )
