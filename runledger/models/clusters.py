"""Cluster jobs by their run statistics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.runs import failed
from runledger.sources.scratch import materialize

PROFILE_COLUMNS = ("log_runs", "failure_share", "log_seconds")


def build_job_profiles(runs: DataFrame) -> DataFrame:
    """Compute each job's log run count, failure rate and log mean duration."""
    duration = F.col("execution_time_seconds")
    valid_duration = F.when(duration >= 0, duration)
    mean_seconds = F.try_divide(
        F.sum(valid_duration).cast("double"), F.count(valid_duration)
    )
    return runs.groupBy("job_name").agg(
        F.log(F.count("*")).alias("log_runs"),
        (F.count_if(failed()) / F.count("*")).alias("failure_share"),
        F.log1p(F.zeroifnull(mean_seconds)).alias("log_seconds"),
    )


def cluster_jobs(runs: DataFrame, num_clusters: int = 5, seed: int = 0) -> DataFrame:
    """Return each job's profile with a ``cluster_id`` assigned by k-means on the standardised profiles."""
    profiles = materialize(build_job_profiles(runs))
    stats = profiles.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in PROFILE_COLUMNS]
    ).first()
    scaled_columns = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(PROFILE_COLUMNS, stats)
        if stddev
    ]
    if not scaled_columns:
        return profiles.withColumn("cluster_id", F.lit(0))
    features = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_columns))
    )
    model = KMeans(k=num_clusters, seed=seed, tol=0.01, predictionCol="cluster_id").fit(
        features
    )
    return model.transform(features).drop("features")
