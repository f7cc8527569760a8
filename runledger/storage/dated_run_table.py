"""A copy-on-write run table partitioned by start date.

Reads need no join and support partition pruning, and an upsert rewrites only the affected partitions.
This suits large, infrequent upserts; use ``RunTable`` for frequent small ones.
"""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.functions.times import utc_date
from runledger.operators.constraints import cast_to_stored_types
from runledger.operators.joins import key_filter, upsert_rows
from runledger.operators.mapping import RUN_FIELDS, RUN_ID, FieldMapping
from runledger.operators.upsert import resolve_updates
from runledger.sources import files
from runledger.sources.scratch import materialize
from runledger.sources.sinks import rebalance_by, write_table
from runledger.sources.tables import create_empty_df
from runledger.storage.versions import VersionLog

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DatePartitionedRunTable:
    """A run table at ``path`` with columns defined by ``mapping``. Each version maps start dates to directories.

    An upsert commits all partitions atomically, so :meth:`read` sees a run exactly once even if it changes
    partition. Superseded directories are then removed from ``data/``, so plain Parquet readers see no
    duplicates. Set ``retained_versions`` to keep that many previous versions for in-flight readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        mapping: FieldMapping = RUN_FIELDS,
        retained_versions: int = 0,
    ) -> None:
        self._spark = spark
        self._path = path
        self._mapping = mapping
        self._retained_versions = retained_versions
        self._log = VersionLog(spark, path)

    def create_from(self, runs_df: DataFrame) -> None:
        """Create the table from ``runs_df``. Raises ``VersionConflict`` if it already exists."""
        self._publish(1, runs_df, {})

    def read(self) -> DataFrame:
        """Read all runs with their ``start_date`` partition column. Filters on that column prune partitions."""
        _, manifest = self._log.latest()
        return self._scan(manifest, manifest["folders"])

    def upsert(self, updates_df: DataFrame) -> DataFrame:
        """Upsert runs and return flags for whether each was ``inserted`` or ``moved`` to another partition.

        ``updates_df`` must have one row per run, with validated mapped fields and ``recorded_at``. Runs are
        matched across all partitions, since an update may change the start date.
        """
        version, manifest = self._log.latest()
        partition_dirs = manifest["folders"]
        target_df = self._scan(manifest, partition_dirs).drop("start_date")
        typed_df = cast_to_stored_types(
            updates_df.select(*self._mapping.columns, "recorded_at"), self._mapping
        )
        matched_df = key_filter(typed_df.select(RUN_ID))(target_df)
        resolved_df = materialize(
            resolve_updates(
                matched_df,
                typed_df,
                target_df.agg(F.max("id")).scalar(),
                ["started_on"],
            )
        )

        is_insert = F.col("previous").isNull()
        new_date = utc_date("started_on")
        old_date = F.when(is_insert, new_date).otherwise(
            utc_date("previous.started_on")
        )
        dates_df = resolved_df.select(
            F.explode(F.array(new_date, old_date).cast("array<string>"))
        ).distinct()
        affected_dates = {date or _NULL_PARTITION for (date,) in dates_df.collect()}

        affected_df = self._scan(manifest, affected_dates & partition_dirs.keys()).drop(
            "start_date"
        )
        unchanged_dirs = {
            date: directory
            for date, directory in partition_dirs.items()
            if date not in affected_dates
        }
        self._publish(
            version + 1,
            upsert_rows(affected_df, resolved_df.drop("previous"), [RUN_ID]),
            unchanged_dirs,
        )
        self.retire_folders()
        return resolved_df.select(
            RUN_ID,
            (~new_date.eqNullSafe(old_date)).alias("moved"),
            is_insert.alias("inserted"),
        )

    def retire_folders(self) -> None:
        """Remove partitions that no retained version references from ``data/``, including any orphaned by a crash.

        Directories written by this process are deleted. All others are preserved by moving them to ``retired/``.
        """
        latest_version = self._log.latest_number()
        versions = range(
            max(latest_version - self._retained_versions, 1), latest_version + 1
        )
        referenced_dirs = {
            path
            for version in versions
            for path in self._log.content(version)["folders"].values()
        }
        for write_dir in files.list_names(self._spark, self._log.data_path):
            for directory in (
                set(self._date_folders(write_dir).values()) - referenced_dirs
            ):
                if files.is_owned_temp_path(self._log.locate(directory)):
                    files.delete_temp_dir(self._spark, self._log.locate(directory))
                else:
                    files.move(
                        self._spark,
                        self._log.locate(directory),
                        f"{self._path}/retired/{directory}",
                    )

    def _publish(
        self, version: int, runs_df: DataFrame, unchanged_dirs: dict[str, str]
    ) -> None:
        write_dir = self._log.new_folder()
        partitioned_df = rebalance_by(
            runs_df.withColumn("start_date", utc_date("started_on")), "start_date"
        )
        write_table(partitioned_df, self._log.locate(write_dir), ["start_date"])
        partition_dirs = unchanged_dirs | self._date_folders(write_dir)
        self._log.publish(
            version,
            {
                "schema": runs_df.schema.toNullable().jsonValue(),
                "folders": partition_dirs,
            },
        )

    def _date_folders(self, write_dir: str) -> dict[str, str]:
        names = files.list_names(self._spark, self._log.locate(write_dir))
        return {
            name.removeprefix("start_date="): f"{write_dir}/{name}" for name in names
        }

    def _scan(self, manifest: dict[str, Any], dates: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"]).add("start_date", "date")
        paths = [self._log.locate(manifest["folders"][date]) for date in dates]
        if not paths:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._log.data_path)
        return reader.parquet(*paths).select(*schema.names)
