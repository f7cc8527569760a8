"""Filter, validate and route state-change events."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.text import is_non_empty
from runledger.operators.joins import broadcast_if_small
from runledger.vocabulary import EVENT_DETAIL_TYPE, EVENT_SOURCE, ACTIVE_STATES

RUN_KEYS = ("job_name", "job_run_id")
# Job state-change deliveries that match on these columns are duplicates: only received_at can differ.
EVENT_DEDUP_KEYS = ("event_id", "event_time", "account", *RUN_KEYS, "state")

# Maps each allowlist in a pattern or trigger rule to the event column it filters.
_PATTERN_COLUMNS = {
    "sources": "source",
    "detail_types": "detail_type",
    "states": "state",
    "job_names": "job_name",
}


@dataclass(frozen=True)
class EventPattern:
    """Allowed values for each event field. ``None`` matches anything; an empty list matches nothing."""

    sources: Sequence[str] | None = None
    detail_types: Sequence[str] | None = None
    states: Sequence[str] | None = None
    job_names: Sequence[str] | None = None

    def matches(self) -> Column:
        """Return a predicate for matching events. Strings are compared exactly, and the result is never null."""
        condition = F.lit(True)
        for field_name, column in _PATTERN_COLUMNS.items():
            allowed_values = getattr(self, field_name)
            if allowed_values is not None:
                condition &= F.col(column).isNotNull() & F.col(column).isin(
                    list(allowed_values)
                )
        return condition


JOB_STATE_CHANGES = EventPattern(
    sources=(EVENT_SOURCE,), detail_types=(EVENT_DETAIL_TYPE,)
)


def has_run_keys() -> Column:
    """Return a predicate for events with a non-empty job name and run ID."""
    return is_non_empty(F.col("job_name")) & is_non_empty(F.col("job_run_id"))


def open_state_order() -> Column:
    """Return the 1-based lifecycle position of the event's state, or null if the state is not active."""
    return F.nullifzero(F.array_position(F.lit(list(ACTIVE_STATES)), F.col("state")))


def filter_accepted_events(
    events: DataFrame, pattern: EventPattern = JOB_STATE_CHANGES
) -> DataFrame:
    """Return the deliveries that match the pattern and have both run keys."""
    return events.filter(pattern.matches() & has_run_keys())


def route_events(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per delivery and matching trigger rule, tagged with the ``rule_id``.

    Rules are indexed by source, with a wildcard key for those that accept any source. This allows an
    equi-join that compares each event only with its candidate rules.
    """
    wildcard = F.lit("*")
    keys = F.transform(
        F.array_distinct(F.array_compact("sources")),
        lambda source: F.concat(F.lit("="), source),
    )
    index = rules.select(
        "rule_id",
        *_PATTERN_COLUMNS,
        F.explode(F.coalesce(keys, F.array(wildcard))).alias("entry")
    )
    keyed_events = events.withColumn(
        "entry", F.explode(F.array(F.concat(F.lit("="), "source"), wildcard))
    )

    routed_events = keyed_events.join(broadcast_if_small(index), "entry")
    for allowlist, column in _PATTERN_COLUMNS.items():
        routed_events = routed_events.filter(
            F.col(allowlist).isNull() | F.array_contains(allowlist, F.col(column))
        )
    return routed_events.select("rule_id", *events.columns)


def count_deliveries_per_rule(routed_events: DataFrame) -> DataFrame:
    """Return the delivery count and earliest ``received_at`` for each rule and event."""
    return routed_events.groupBy("rule_id", "event_id").agg(
        F.count("*").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
    )
