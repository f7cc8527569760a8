"""Tests that sliced windows match native window functions and split hot groups across partitions."""

import statistics
from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from runledger.operators import ordered, quantiles
from runledger.operators.groups import apply_per_group
from runledger.sources.scratch import materialize
from tests.support import NOON, make_df, collect_sorted

SCHEMA = "job STRING, at TIMESTAMP, name STRING, value BIGINT"


def skewed_rows(count: int) -> list[tuple]:
    """Generate rows where about half share one job and about a third share one timestamp."""
    rng = Random(count)
    microsecond = timedelta(microseconds=1)
    return [
        (
            rng.choice(["hot", "hot", None, f"job{rng.randrange(40)}"]),
            rng.choice(
                [None, NOON + 7 * microsecond, NOON + rng.randrange(99) * microsecond]
            ),
            f"{rng.choice('aé￮🚚')}{i}",
            rng.choice([None, rng.randrange(-50, 50), rng.randrange(9)]),
        )
        for i in range(count)
    ]


@pytest.mark.parametrize(
    ("keys", "count"),
    [(["job"], 3000), ([], 3000), (["job"], 40), ([], 1), (["job"], 0)],
)
def test_measures_match_native_window_functions(spark, keys, count):
    df = materialize(make_df(spark, SCHEMA, skewed_rows(count)))
    window = Window.partitionBy(*keys).orderBy("at", "name")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    pairs = {
        "position": (ordered.position(), F.row_number().over(window)),
        "sum": (
            ordered.running_sum("value"),
            F.zeroifnull(F.sum("value").over(window)),
        ),
        "sum_before": (
            ordered.running_sum("value", inclusive=False),
            F.zeroifnull(F.sum("value").over(preceding)),
        ),
        "max_before": (
            ordered.running_max("value", inclusive=False),
            F.max("value").over(preceding),
        ),
        "min": (ordered.running_min("value"), F.min("value").over(window)),
        "total": (
            ordered.group_sum("value"),
            F.sum("value").over(Window.partitionBy(*keys)),
        ),
        "previous": (ordered.previous("value"), F.lag("value").over(window)),
        "following": (ordered.following("value"), F.lead("value").over(window)),
    }
    result = ordered.scan(
        df, keys, ["at", "name"], **{name: pair[0] for name, pair in pairs.items()}
    )
    assert collect_sorted(result) == collect_sorted(
        df.withColumns({name: pair[1] for name, pair in pairs.items()})
    )


@pytest.mark.parametrize("keys", [["job"], []])
def test_window_partitions_stay_small_under_skew(spark, keys):
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    slice_size = ordered.WindowMeasure(
        within_slice=lambda window: F.count("*").over(window.rowsBetween(*full_frame)),
        summary=F.count("*"),
        across_slices=lambda summary, window: summary,
        combine=lambda within_slice, across_slices: within_slice,
    )
    sizes = ordered.scan(
        materialize(make_df(spark, SCHEMA, skewed_rows(6000))),
        keys,
        ["at", "name"],
        size=slice_size,
    )
    assert sizes.agg(F.max("size")).first()[0] < 6000 / 12


def test_row_numbers_are_assigned_across_multiple_tasks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = [row[2] for row in skewed_rows(2000)]
    numbered = ordered.with_row_number(
        make_df(spark, "name STRING", zip(names)), ["name"], "number"
    )
    assert len(numbered.inputFiles()) > 1
    assert collect_sorted(numbered, "number", "name") == list(
        enumerate(sorted(names), 1)
    )


def test_skew_handling_applies_only_to_hot_groups(spark):
    def label_groups(df, groups):
        return df.groupBy("job").agg(
            F.count("*").alias("size"), F.lit(groups.are_hot).alias("is_hot")
        )

    labelled = collect_sorted(
        apply_per_group(
            make_df(spark, SCHEMA, skewed_rows(3000)), ["job"], label_groups
        )
    )
    assert {job for job, _, is_hot in labelled if is_hot} == {"hot", None}
    assert sum(size for _, size, _ in labelled) == 3000


def test_quantiles_are_exact_for_hot_and_regular_groups(spark):
    def summarize(df, groups):
        distribution = quantiles.build_distribution(df, groups, F.col("value"))
        percentiles = [
            quantiles.nearest_rank(percent).alias(f"p{percent}")
            for percent in (0, 90, 100)
        ]
        return distribution.agg(
            quantiles.size().alias("size"),
            quantiles.median().alias("median"),
            *percentiles,
        )

    rows = skewed_rows(3000)
    result = apply_per_group(make_df(spark, SCHEMA, rows), ["job"], summarize)
    summaries = {job: summary for job, *summary in result.collect()}
    for job in {row[0] for row in rows}:
        values = sorted(
            Decimal(row[3]) for row in rows if row[0] == job and row[3] is not None
        )
        p90 = values[-(-len(values) * 9 // 10) - 1]
        assert summaries[job] == [
            len(values),
            statistics.median(values),
            values[0],
            p90,
            values[-1],
        ]
