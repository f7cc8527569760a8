"""Read and write the report CSV: UTF-8 with a header, LF line endings, and one record per job in rank order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.text import csv_field
from runledger.functions.times import format_time
from runledger.operators import ordered
from runledger.operators.metrics import REPORT_COLUMNS, REPORT_SCHEMA, rank_order
from runledger.sources import files
from runledger.sources.scratch import materialize, scratch_path


def csv_record() -> Column:
    """Format a job's metrics as one CSV record."""
    values = [
        format_time(name) if name == "last_run_time" else F.col(name)
        for name in REPORT_COLUMNS
    ]
    return F.concat_ws(",", *map(csv_field, values))


def write_report_csv(metrics: DataFrame, path: str) -> bool:
    """Write job metrics to a single CSV file at ``path``. If there are none, write nothing and return False.

    Executors format, sort and write the records as ordered part files. Only the final concatenation
    of those files is sequential, and it uses constant memory.
    """
    if metrics.isEmpty():
        return False
    spark = metrics.sparkSession
    staging_path = scratch_path(spark)
    files.create_file_atomically(
        spark, f"{staging_path}/header", ",".join(REPORT_COLUMNS).encode() + b"\n"
    )
    metrics.orderBy(*rank_order()).select(csv_record()).write.text(
        f"{staging_path}/parts", compression="none", lineSep="\n"
    )
    part_files = sorted(
        files.list_names(spark, f"{staging_path}/parts"),
        key=lambda name: int(name.split("-")[1]),
    )
    files.concatenate_files(
        spark,
        [
            f"{staging_path}/header",
            *[f"{staging_path}/parts/{name}" for name in part_files],
        ],
        path,
    )
    return True


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read metrics from a report CSV. Empty strings and nulls are indistinguishable, so both are read as null."""
    csv_options = {
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "mode": "FAILFAST",
    }
    records = read_csv_records(spark, path).filter(F.col("record_no") > 0)
    parsed = records.withColumn(
        "job", F.from_csv("csv_record", REPORT_SCHEMA, csv_options)
    )
    return parsed.select("job.*", F.col("record_no").alias("job_rank"))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV records, numbered from 0. Return an empty DataFrame if the file does not exist.

    Quoted fields may contain line breaks, so a line starts a record only if an even number of quotes
    precede it. Counting quotes with a running sum allows the file to be read in parallel.
    """
    if not files.exists(spark, path):
        return spark.createDataFrame([], "record_no BIGINT, csv_record STRING")
    line_position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")
    ).alias("place")
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(line_position, "value")
    )

    quotes_before = ordered.running_sum(
        F.regexp_count("value", F.lit('"')), inclusive=False
    )
    lines = materialize(ordered.scan(lines, [], ["place"], quotes_before=quotes_before))
    running_record_count = ordered.running_sum(1 - F.col("quotes_before") % 2)
    lines = ordered.scan(lines, [], ["place"], records_begun=running_record_count)

    record_lines = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    records = lines.groupBy((F.col("records_begun") - 1).alias("record_no"))
    return records.agg(F.array_join(record_lines, "\n").alias("csv_record"))
