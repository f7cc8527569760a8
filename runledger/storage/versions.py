"""A log of versioned manifests that provides atomic commits for Parquet tables.

Data is always written to new directories under ``data/``. The manifest is written last and lists the
directories that make up the table, so readers never see a partial write and a crash leaves only an
orphaned directory. If two writers commit concurrently, the later one fails. This is guaranteed only on
file systems such as HDFS, where a rename never overwrites an existing file.
"""

import json
from typing import Any

from pyspark.sql import SparkSession

from runledger.sources import files


class VersionConflict(Exception):
    """Raised when another writer committed first. The failed write has no effect and can be retried."""


class VersionLog:
    """The commit log of the table at ``path``. Versions are numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._seen = 0

    @property
    def data_path(self) -> str:
        """The root path of all data directories."""
        return f"{self._path}/data"

    def latest_number(self) -> int:
        """Return the latest version, or 0 if the table does not exist.

        Uses exponential search to avoid listing the log directory.
        """
        step = 1
        while step:
            if files.exists(self._spark, self._file(self._seen + step)):
                self._seen += step
                step *= 2
            else:
                step //= 2
        return self._seen

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version number and its manifest."""
        version = self.latest_number()
        if not version:
            raise FileNotFoundError(f"There is no table at {self._path}")
        return version, self.content(version)

    def content(self, version: int) -> dict[str, Any]:
        """Read the manifest of ``version``."""
        return json.loads(files.read_bytes(self._spark, self._file(version)))

    def publish(self, version: int, manifest: dict[str, Any]) -> None:
        """Commit ``manifest`` as ``version``. Raises :class:`VersionConflict` if that version already exists."""
        try:
            files.create_file_atomically(
                self._spark, self._file(version), json.dumps(manifest).encode()
            )
        except FileExistsError as error:
            raise VersionConflict(
                f"The table at {self._path} has a version {version} already"
            ) from error

    def new_folder(self) -> str:
        """Generate a unique name for a data directory."""
        return files.generate_temp_dir_path(self.data_path, "write=")

    def locate(self, folder: str) -> str:
        """Return the full path of a data directory."""
        return f"{self.data_path}/{folder}"

    def _file(self, version: int) -> str:
        return f"{self._path}/versions/{version:010d}.json"
