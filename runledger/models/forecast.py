"""Forecast each job's daily capacity usage."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.runs import usage_seconds
from runledger.functions.times import timestamp_lit, utc_date

HALF_LIFE_DAYS = 5
# The target weekday outweighs the other six combined, so consistent usage on that weekday determines the forecast.
SAME_WEEKDAY_WEIGHT = 11


def forecast_capacity(runs: DataFrame, start_date: date, days: int = 7) -> DataFrame:
    """Return forecast and actual usage for ``days`` dates from ``start_date``, for each job with earlier runs.

    The forecast is a weighted median of daily usage before ``start_date``, favouring recent days and the
    same weekday. Unlike a mean, it predicts zero on a weekly job's idle days and is robust to an outlier
    run. Idle days need no rows because the total weight of all days is a geometric series.
    """
    end_time = datetime.combine(start_date + timedelta(days=days), time())
    daily_usage = (
        runs.filter(F.col("started_on") < timestamp_lit(end_time))
        .groupBy(
            "job_name",
            F.date_diff(utc_date("started_on"), F.lit(start_date)).alias("day"),
        )
        .agg(F.sum(usage_seconds()).cast("double").alias("used"))
        .repartition("job_name")
    )

    day = F.col("day")
    target = F.col("target")
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    weight = F.when(
        day < 0,
        F.pow(decay, -day)
        * F.when((target - day) % 7 == 0, SAME_WEEKDAY_WEIGHT).otherwise(1),
    )
    total_weight = decay / (1 - decay) + (SAME_WEEKDAY_WEIGHT - 1) * F.pow(
        decay, 7 - target % 7
    ) / (1 - decay**7)
    usage_window = Window.partitionBy("job_name", target).orderBy(F.desc("used"))
    candidates = daily_usage.withColumn(
        "target", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    candidates = candidates.withColumn(
        "is_reached", (day < 0) & (2 * F.sum(weight).over(usage_window) > total_weight)
    )
    forecasts = candidates.groupBy(
        "job_name", F.date_add(F.lit(start_date), target).alias("forecast_date")
    ).agg(
        F.zeroifnull(F.max(F.when(day == target, F.col("used")))).alias(
            "actual_dpu_seconds"
        ),
        F.zeroifnull(F.max(F.when(F.col("is_reached"), F.col("used")))).alias(
            "forecast_dpu_seconds"
        ),
        F.min(day).alias("since"),
    )
    return forecasts.filter(F.col("since") < 0).drop("since")
