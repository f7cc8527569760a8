"""Event delivery quality and run state transitions derived from the event feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.times import seconds_between, utc_date
from runledger.operators import ordered
from runledger.operators.events import (
    EVENT_DEDUP_KEYS,
    RUN_KEYS,
    filter_accepted_events,
    open_state_order,
)
from runledger.operators.groups import GroupStrategy, apply_per_group
from runledger.operators.mapping import RUN_ID


def event_delivery_quality(events: DataFrame, late_seconds: int = 300) -> DataFrame:
    """Measure duplicate, late and out-of-order event deliveries per account and day. Order is checked per run."""

    def add_earliest_successor_arrival(
        deliveries: DataFrame, strategy: GroupStrategy
    ) -> DataFrame:
        arrivals = deliveries.groupBy(*EVENT_DEDUP_KEYS).agg(
            F.min("received_at").alias("arrival"), F.count("*").alias("deliveries")
        )
        # Sort newest first. Break ties by latest arrival, so simultaneous events do not count as out of order.
        newest_first = [
            -F.unix_micros("event_time"),
            -F.unix_micros("arrival"),
            "event_id",
        ]
        return strategy.scan(
            arrivals, newest_first, soonest=ordered.running_min("arrival")
        )

    event_arrivals = apply_per_group(
        filter_accepted_events(events), RUN_KEYS, add_earliest_successor_arrival
    )
    delay = seconds_between("event_time", "arrival")
    return event_arrivals.groupBy(
        "account", utc_date("event_time").alias("event_date")
    ).agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("event_count"),
        F.count_if(delay > late_seconds).alias("late_events"),
        F.max(delay).alias("max_delay_seconds"),
        F.count_if(F.col("soonest") < F.col("arrival")).alias("overtaken_events"),
    )


def state_transitions(events: DataFrame) -> DataFrame:
    """Summarize each job's state transitions and the time spent in the source state.

    Events are first aggregated to one row per run and state, so the size of each window partition
    is bounded by the number of states.
    """
    state_events = filter_accepted_events(events).filter(F.col("state").isNotNull())
    state_entries = state_events.groupBy(*RUN_KEYS, "state").agg(
        F.min("event_time").alias("entered_at")
    )
    run_window = Window.partitionBy(*RUN_KEYS).orderBy(
        "entered_at", open_state_order().asc_nulls_last(), "state"
    )
    transitions = state_entries.select(
        "job_name",
        F.col("state").alias("from_state"),
        F.lead("state").over(run_window).alias("to_state"),
        seconds_between("entered_at", F.lead("entered_at").over(run_window)).alias(
            "seconds"
        ),
    )
    return (
        transitions.filter(F.col("to_state").isNotNull())
        .groupBy("job_name", "from_state", "to_state")
        .agg(
            F.count("*").alias("move_count"),
            F.avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def event_record_disagreement(events: DataFrame, records: DataFrame) -> DataFrame:
    """Compare each event's state with the run record's state at delivery time, aggregated by day.

    The as-of join avoids a pairwise match: each run's records and deliveries are unioned into one
    timeline, and the record with the highest ``record_id`` so far is forward-filled.
    """
    record = F.struct("record_id", "job_name", "job_state").alias("record")
    observations = records.filter(F.col(RUN_ID).isNotNull()).select(
        RUN_ID, F.col("observed_at").alias("at"), record
    )
    deliveries = filter_accepted_events(events).select(
        *RUN_KEYS, F.col("received_at").alias("at"), "state"
    )

    def forward_fill_record(timeline: DataFrame, strategy: GroupStrategy) -> DataFrame:
        # Only deliveries have a job_name here, so on timestamp ties records sort first and are visible to them.
        sort_keys = ["at", "job_name", "state"]
        aggregated = timeline.groupBy(RUN_ID, *sort_keys).agg(
            F.max("record").alias("record"), F.count("job_name").alias("deliveries")
        )
        return strategy.scan(
            aggregated, sort_keys, visible=ordered.running_max("record")
        )

    filled = apply_per_group(
        observations.unionByName(deliveries, allowMissingColumns=True),
        [RUN_ID],
        forward_fill_record,
    )
    record_found = F.col("visible.job_name").eqNullSafe(F.col("job_name"))
    return (
        filled.filter(F.col("deliveries") > 0)
        .groupBy(
            utc_date("at").alias("received_date"),
            F.col("state").alias("event_state"),
            record_found.alias("record_found"),
            F.when(record_found, F.col("visible.job_state")).alias("record_state"),
        )
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count_distinct(RUN_ID).alias("run_count"),
        )
    )
