"""File I/O from within Spark tasks, for formats that Spark has no writer for.

Uses PyArrow filesystems, so files can be on a shared disk, HDFS, S3 or GCS.
"""

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from runledger.sources import files


def new_folder(spark: SparkSession, path: str) -> str:
    """Return the qualified URI that tasks use to write to ``path``. Raise ``FileExistsError`` if it already exists."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    return files.get_qualified_uri(spark, path)


def get_task_file_name(suffix: str) -> str:
    """Return the current task's output file name, which is stable across retries and sorts in partition order."""
    return f"part-{TaskContext.get().partitionId():07d}{suffix}"


@contextmanager
def create(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success. A retried task overwrites its previous output."""
    fs, folder = _resolve_filesystem(folder_uri)
    fs.create_dir(folder)
    temp_path = posixpath.join(folder, f".draft-{uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, posixpath.join(folder, name))


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, folder = _resolve_filesystem(folder_uri)
    return fs.open_input_file(posixpath.join(folder, name))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
