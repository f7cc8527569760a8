"""Tests that sketch-based estimates stay within their error bounds."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from runledger.analytics import sketches
from runledger.operators.events import filter_accepted_events
from runledger.queries import dataset
from runledger.queries.events import approx_rolling_distinct
from runledger.sources.tables import JOB_RUNS
from runledger.vocabulary import EVENT_DETAIL_TYPE, EVENT_SOURCE
from tests.support import NOON, collect_sorted

LARGE_COUNT = 400_000


def group_by_report_date(rows: list[tuple]) -> dict:
    """Group the values of each (timestamp, *values) row under every report date whose window contains the timestamp."""
    windows = defaultdict(list)
    for timestamp, *values in rows:
        for day_offset in range(7):
            windows[(timestamp + timedelta(days=day_offset, hours=17)).date()].append(
                values
            )
    return windows


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_quantiles_are_within_rank_error_bound_in_every_window(spark, request, tables):
    runs = JOB_RUNS.load(spark, request.getfixturevalue(tables))
    windows = group_by_report_date(
        collect_sorted(runs.select("started_on", "execution_time_seconds").dropna())
    )
    actual = collect_sorted(sketches.approx_duration_quantiles(runs))
    assert [row[:2] for row in actual] == [
        (day, percent) for day in sorted(windows) for percent in (50, 90, 99)
    ]
    for day, percent, count, seconds in actual:
        ranks = [
            rank
            for rank, (value,) in enumerate(sorted(windows[day]), 1)
            if value == seconds
        ]
        assert count == len(windows[day])
        assert (
            min(abs(rank - count * percent / 100) for rank in ranks)
            <= 0.002 * count + 1
        )


def test_quantiles_are_within_error_bound_after_sketch_compression(spark):
    duration = (F.col("id") / Decimal(100)).cast("decimal(12,2)")
    runs = spark.range(LARGE_COUNT).withColumns(
        {"started_on": F.lit(NOON), "execution_time_seconds": duration}
    )
    for _, percent, _, seconds in collect_sorted(
        sketches.approx_duration_quantiles(runs)
    ):
        assert (
            abs(float(seconds) * 100 - LARGE_COUNT * percent / 100)
            <= 0.002 * LARGE_COUNT
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_distinct_counts_are_within_tolerance_in_every_window(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    events = filter_accepted_events(dataset.events(spark, data_dir))
    windows = group_by_report_date(
        collect_sorted(events, "event_time", "job_name", "job_run_id")
    )
    actual = collect_sorted(approx_rolling_distinct(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (day, len(windows[day])) for day in sorted(windows)
    ]
    for day, _, *estimates in actual:
        assert estimates == pytest.approx(
            [len(set(column)) for column in zip(*windows[day])], rel=0.05, abs=2
        )


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    constants = {
        "source": EVENT_SOURCE,
        "detail_type": EVENT_DETAIL_TYPE,
        "event_time": NOON,
        "job_name": "a",
    }
    events = spark.range(LARGE_COUNT).withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )
    summaries = sketches.daily_event_summaries(
        events.withColumn("job_run_id", F.col("id").cast("string"))
    )
    assert len(summaries.first()["runs"]) < 40_000
    assert sketches.rolling_distinct(summaries).first()[
        "distinct_runs"
    ] == pytest.approx(LARGE_COUNT, rel=0.03)


def test_frequent_errors_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    message = (
        F.when(row_id % 400 == 0, "frequent")
        .when(row_id % 1600 == 1, "rare")
        .otherwise(row_id.cast("string"))
    )
    runs = spark.range(LARGE_COUNT).withColumns(
        {"job_state": F.lit("FAILED"), "error_message": message}
    )
    assert collect_sorted(sketches.frequent_errors(runs)) == [
        ("frequent", LARGE_COUNT // 400, LARGE_COUNT)
    ]
