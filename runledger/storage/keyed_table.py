"""A merge-on-read Parquet table with one row per key that supports upserts without a full rewrite.

Plain Parquet has no ``MERGE``, so the table is stored as a short list of directories. Each write adds a
change set with only the changed rows, reads return the latest row for each key, and periodic compaction
merges all directories into one. Large directories are bucketed by a hash of the key, so that key lookups
scan only a few files.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.operators.joins import (
    join_null_safe,
    build_bloom_key_filter,
    within_time_bounds,
)
from runledger.sources import files
from runledger.sources.sinks import BatchId, rebalance_by, write_table
from runledger.sources.tables import create_empty_df
from runledger.storage.versions import VersionConflict, VersionLog

MAX_CHANGE_SETS = 64
BUCKET_BYTES = 32 * 1024 * 1024
MAX_BUCKETS = 1 << 16
# Up to this bucket count, a few tasks each write one file per bucket. Above it, a shuffle is worth the cost.
MAX_UNGATHERED_BUCKETS = 64
_MAX_FILES_PER_BUCKET = 16


@dataclass(frozen=True)
class _Version:
    schema: dict[str, Any]
    snapshots: list[str] = field(default_factory=list)
    change_sets: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    buckets: dict[str, int] = field(default_factory=dict)
    highest: int | None = None

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def folders(self) -> list[str]:
        return self.snapshots + self.change_sets


class KeyedTable:
    """A table at ``path`` that is unique on ``keys``. Null is a valid key; without keys, the table is append-only.

    Files are sorted by the time column ``cluster_by`` to enable data skipping for filters on it.
    The table tracks the high-water mark of the integer column ``serial``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        cluster_by: str | None = None,
        serial: str | None = None,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self._cluster_by = cluster_by
        self._serial = serial
        self._log = VersionLog(spark, path)

    def version(self) -> int:
        """Return the current version number, which increases with every commit."""
        return self._log.latest_number()

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.version() > 0

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._log.publish(
                1, asdict(_Version(schema.toNullable().jsonValue(), highest=0))
            )

    def create_from(self, rows: DataFrame) -> None:
        """Create the table from ``rows``. Raises ``VersionConflict`` if it already exists."""
        folder, buckets = self._write(rows, files.get_input_size_bytes(rows))
        manifest = _Version(
            rows.schema.toNullable().jsonValue(), [folder], buckets=buckets
        )
        self._log.publish(
            1, asdict(replace(manifest, highest=self._highest_in(manifest, [folder])))
        )

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later writes. Filters are pushed down to every directory.

        If ``around`` is given, rows whose key does not appear in it may be omitted. Only the matching buckets
        are scanned, and a batch can be joined to the result without shuffling the full table.
        """
        _, manifest = self._latest()
        folders = manifest.folders
        should_prune = bool(around is not None and self.keys and folders)
        bucket_ids = self._buckets_of(around, manifest) if should_prune else None
        typed_keys = (
            F.col(key).try_cast(manifest.struct[key].dataType).alias(key)
            for key in self.keys
        )
        filter_by_keys = (
            build_bloom_key_filter(around.select(*typed_keys))
            if should_prune
            else lambda rows: rows
        )
        in_time_range = F.lit(True)
        if should_prune and self._cluster_by in self.keys:
            in_time_range = within_time_bounds(around, self._cluster_by)

        def scan(selected_folders: Sequence[str]) -> DataFrame:
            return filter_by_keys(
                self._scan(manifest, selected_folders, bucket_ids).filter(in_time_range)
            )

        if self.keys and len(folders) > 1:
            changed_keys_df = scan(folders[1:]).select(
                *self.keys, F.col("_version").alias("_rewritten_in")
            )
            is_superseded = F.zeroifnull("_version") < F.col("_rewritten_in")
            unchanged_df = join_null_safe(
                scan(folders[:-1]),
                changed_keys_df,
                self.keys,
                "left_anti",
                is_superseded,
            )
            latest_df = unchanged_df.union(scan(folders[-1:]))
        else:
            latest_df = scan(folders)
        return latest_df.filter(~F.col("_deleted").eqNullSafe(True)).drop(
            "_version", "_deleted"
        )

    def highest(self) -> int:
        """Return the high-water mark of the ``serial`` column, including deleted rows, with a minimum of 0."""
        _, manifest = self._latest()
        return (
            self._highest_in(manifest, manifest.folders)
            if manifest.highest is None
            else manifest.highest
        )

    def last_batch(self, writer: str) -> int | None:
        """Return the number of the last batch merged by ``writer``, if any."""
        return self._latest()[1].last_batches.get(writer) if self.exists() else None

    def has_merged(self, batch: BatchId) -> bool:
        """Return whether ``batch`` has already been merged."""
        last_batch_number = self.last_batch(batch.writer)
        return last_batch_number is not None and batch.number <= last_batch_number

    def merge(
        self,
        rows: DataFrame,
        batch: BatchId | None = None,
        removed: DataFrame | None = None,
        based_on: int | None = None,
        known_bytes: int | None = None,
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``removed`` in one atomic commit.

        Keys must be unique across both inputs. The table is created if missing, new columns are added to
        the schema, and an already merged ``batch`` is skipped. Raises ``VersionConflict`` if the table has
        changed since version ``based_on``. Large inputs are written twice, first to measure their size,
        unless ``known_bytes`` provides an estimate of their Parquet size.
        """
        if batch and self.has_merged(batch):
            return
        self.create_if_absent(rows.schema)
        version_number, manifest = self._latest()
        if based_on not in (None, version_number):
            raise VersionConflict(
                f"The rows are based on version {based_on}, but the table is at {version_number}"
            )
        schema = _merge_schemas(manifest.struct, rows.schema)
        changes_df = rows.withColumn("_deleted", F.lit(False))
        if removed is not None and manifest.folders:
            tombstones_df = removed.select(*self.keys, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        folder, buckets = self._write(
            changes_df.withColumn("_version", F.lit(version_number + 1)), known_bytes
        )
        new_manifest = replace(
            manifest,
            schema=schema.jsonValue(),
            change_sets=[*manifest.change_sets, folder],
            last_batches=manifest.last_batches
            | ({batch.writer: batch.number} if batch else {}),
            buckets=manifest.buckets | buckets,
        )
        high_water_mark = max(self.highest(), self._highest_in(new_manifest, [folder]))
        self._log.publish(
            version_number + 1, asdict(replace(new_manifest, highest=high_water_mark))
        )
        if len(new_manifest.change_sets) >= MAX_CHANGE_SETS:
            self.compact()

    def compact(self) -> None:
        """Compact all snapshots and change sets into a single snapshot."""
        version_number, manifest = self._latest()
        folder, buckets = self._write(
            self.read(), sum(map(self._size, manifest.folders))
        )
        new_manifest = replace(
            manifest,
            snapshots=[folder],
            change_sets=[],
            buckets=buckets,
            highest=self.highest(),
        )
        self._log.publish(version_number + 1, asdict(new_manifest))

    def unused_folders(self) -> list[str]:
        """Return the data directories that the latest version does not reference.

        They are never deleted automatically, since a concurrent reader or writer may still be using them.
        """
        _, manifest = self._latest()
        names = files.list_names(self.spark, self._log.data_path)
        return [
            self._log.locate(name) for name in names if name not in manifest.folders
        ]

    def _latest(self) -> tuple[int, _Version]:
        version_number, manifest = self._log.latest()
        return version_number, _Version(**manifest)

    def _highest_in(self, version: _Version, folders: Sequence[str]) -> int:
        if not self._serial:
            return 0
        return max(
            self._scan(version, folders).agg(F.max(self._serial)).first()[0] or 0, 0
        )

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def _buckets_of(self, rows: DataFrame, version: _Version) -> list[int]:
        """Return the bucket ids of ``rows`` for the largest bucket count in ``version``.

        Bucket counts are powers of two, so the ids for smaller counts can be derived by modulo.
        """
        if not version.buckets:
            return []
        keys_df = rows.select(
            *[F.col(key).cast(version.struct[key].dataType) for key in self.keys]
        )
        return [
            bucket
            for (bucket,) in keys_df.select(self._bucket(max(version.buckets.values())))
            .distinct()
            .collect()
        ]

    def _scan(
        self,
        version: _Version,
        folders: Sequence[str],
        bucket_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        schema = version.struct.add("_version", "integer").add("_deleted", "boolean")
        unbucketed = [
            self._log.locate(folder)
            for folder in folders
            if folder not in version.buckets
        ]
        scans = [
            (
                self.spark.read.schema(schema).parquet(*unbucketed)
                if unbucketed
                else create_empty_df(self.spark, schema)
            )
        ]
        bucketed_schema = StructType([*schema.fields]).add("_bucket", "integer")
        for folder in sorted(version.buckets.keys() & folders):
            df = self.spark.read.schema(bucketed_schema).parquet(
                self._log.locate(folder)
            )
            if bucket_ids is not None:
                folder_bucket_ids = sorted(
                    {bucket % version.buckets[folder] for bucket in bucket_ids}
                )
                df = df.filter(
                    f"_bucket IN ({', '.join(map(str, folder_bucket_ids)) or 'NULL'})"
                )
            scans.append(df.drop("_bucket"))
        return reduce(DataFrame.union, scans)

    def _write(
        self, rows: DataFrame, known_bytes: int | None = None
    ) -> tuple[str, Mapping[str, int]]:
        """Write ``rows`` to a new directory, bucketing them if the data is large enough.

        Returns the directory name and a mapping from that name to its bucket count (empty if unbucketed).
        """
        folder = self._log.new_folder()
        sort_cols = [self._cluster_by] if self._cluster_by in rows.columns else []
        if self.keys and (known_bytes or 0) > BUCKET_BYTES:
            num_buckets = min(
                1 << (known_bytes // BUCKET_BYTES).bit_length(), MAX_BUCKETS
            )
            bucketed_df = rows.withColumn("_bucket", self._bucket(num_buckets))
            if num_buckets > MAX_UNGATHERED_BUCKETS:
                bucketed_df = rebalance_by(bucketed_df, "_bucket")
            else:
                bucketed_df = bucketed_df.coalesce(
                    min(num_buckets, _MAX_FILES_PER_BUCKET)
                )
            write_table(
                bucketed_df.sortWithinPartitions("_bucket", *sort_cols),
                self._log.locate(folder),
                ["_bucket"],
            )
            return folder, {folder: num_buckets}

        write_table(
            rows.sortWithinPartitions(*sort_cols) if sort_cols else rows,
            self._log.locate(folder),
        )
        if not self.keys or self._size(folder) <= BUCKET_BYTES:
            return folder, {}
        staging_path = self._log.locate(folder)
        bucketed_result = self._write(
            self.spark.read.schema(rows.schema).parquet(staging_path),
            self._size(folder),
        )
        files.delete_temp_dir(self.spark, staging_path)
        return bucketed_result

    def _size(self, folder: str) -> int:
        return files.get_size_bytes(self.spark, self._log.locate(folder))


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Extend ``existing`` with the new columns of ``incoming``.

    Raises ``TypeError`` if a column's type differs, since that would make older files unreadable.
    """
    columns = incoming.toNullable().fields
    for column in columns:
        if (
            column.name in existing.names
            and column.dataType != existing[column.name].dataType
        ):
            raise TypeError(
                f"Cannot write {column.simpleString()} into {existing[column.name].simpleString()}"
            )
    return StructType(
        existing.fields
        + [column for column in columns if column.name not in existing.names]
    )
