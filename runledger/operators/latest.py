"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by ``order_by``. Nulls sort first.

    Partial aggregation means each task shuffles only one row per key, however many versions it holds.
    Select the columns you need first, since every input column is shuffled.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    )
    return latest.select(
        *[column if column in keys else f"_latest.{column}" for column in df.columns]
    )


def get_current_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return the run ID and the given columns from each run's latest record (highest ``record_id``)."""
    output_cols = list(dict.fromkeys(["job_run_id", *columns]))
    keyed = records.filter(F.col("job_run_id").isNotNull()).select(
        *dict.fromkeys([*output_cols, "record_id"])
    )
    return latest_per_key(keyed, ["job_run_id"], ["record_id"]).select(*output_cols)
