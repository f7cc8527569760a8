"""The run table, which stores the latest record for each run."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.constraints import cast_to_stored_types
from runledger.operators.mapping import RUN_FIELDS, RUN_ID, FieldMapping
from runledger.operators.upsert import resolve_updates
from runledger.sources import files
from runledger.sources.sinks import BatchId
from runledger.sources.tables import JOB_RUNS
from runledger.storage.keyed_table import KeyedTable


class RunTable(KeyedTable):
    """A run table at ``path`` with columns defined by ``mapping``.

    The mapping may change between writes. A new field is added to the schema and is null in older rows;
    a removed field keeps its stored values.
    """

    def __init__(
        self, spark: SparkSession, path: str, mapping: FieldMapping = RUN_FIELDS
    ) -> None:
        super().__init__(spark, path, [RUN_ID], cluster_by="started_on", serial="id")
        self.mapping = mapping

    def ensure(self) -> None:
        """Create the table with the mapping's schema if it does not already exist."""
        self.create_if_absent(self.mapping.table_schema)

    def resolve(
        self,
        updates_df: DataFrame,
        previous: Sequence[str] = (),
        run_ids: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows :meth:`upsert` would write, with the prior values of the columns listed in ``previous``.

        Looking up the ids of existing runs scans only the affected buckets and shuffles few unrelated runs.
        Spark rebroadcasts the keys of cached updates for every directory; pass a materialized copy of
        those keys as ``run_ids`` to broadcast them only once.
        """
        typed_df = cast_to_stored_types(
            updates_df.select(*self.mapping.columns, "recorded_at"), self.mapping
        )
        target_df = self.read(around=typed_df if run_ids is None else run_ids)
        return resolve_updates(target_df, typed_df, F.lit(self.highest()), previous)

    def upsert(self, updates_df: DataFrame, batch: BatchId | None = None) -> None:
        """Upsert runs. ``updates_df`` must have one row per run, with validated mapped fields and ``recorded_at``."""
        self.upsert_and_log(updates_df, previous=(), log=lambda df: df, batch=batch)

    def upsert_and_log(
        self,
        updates_df: DataFrame,
        previous: Sequence[str],
        log: Callable[[DataFrame], DataFrame],
        batch: BatchId | None = None,
        run_ids: DataFrame | None = None,
    ) -> DataFrame:
        """Log and upsert runs. The ``log`` callback writes the result of :meth:`resolve` and returns the stored copy."""
        self.ensure()
        # New ids continue from this version's high-water mark, so the merge must fail if the table has changed.
        base_version = self.version()
        resolved_df = self.resolve(updates_df, previous, run_ids)
        logged_df = log(resolved_df)
        size_bytes = (
            None if logged_df is resolved_df else files.get_input_size_bytes(logged_df)
        )
        self.merge(
            logged_df.select(*resolved_df.drop("previous").columns),
            batch,
            based_on=base_version,
            known_bytes=size_bytes,
        )
        return logged_df


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read the runs at ``path``, which may be a run table or a plain Parquet copy of one."""
    table = RunTable(spark, path)
    return table.read() if table.exists() else JOB_RUNS.read(spark, path)
