"""Hadoop FileSystem utilities for operations that DataFrame readers and writers do not support."""

from collections.abc import Iterable
from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject, JavaPackage
from pyspark.sql import DataFrame, SparkSession

# Directory paths generated by this process. Recursive deletes are restricted to these directories.
_own_folders: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, skipping hidden entries as Spark's readers do."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or directory tree at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_input_size_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``rows``."""
    return sum(
        get_size_bytes(rows.sparkSession, unquote(uri)) for uri in rows.inputFiles()
    )


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raises ``FileExistsError`` if ``path`` already exists."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = _sibling_temp_path(spark, hadoop_path)
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def concatenate_files(spark: SparkSession, parts: Iterable[str], path: str) -> None:
    """Concatenate ``parts`` into a temporary file and rename it to ``path`` once complete."""
    hadoop = _hadoop(spark)
    fs, hadoop_path = _resolve(spark, path)
    temp_path = _sibling_temp_path(spark, hadoop_path)
    with closing(fs.create(temp_path, False)) as output_stream:
        for part in parts:
            part_fs, part_path = _resolve(spark, part)
            with closing(part_fs.open(part_path)) as input_stream:
                input_stream.transferTo(output_stream)
    options = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
    options[0] = hadoop.fs.Options.Rename.OVERWRITE
    hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path, options
    )


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to ``target``. Raises ``FileExistsError`` if ``target`` already exists."""
    fs, source_path = _resolve(spark, path)
    _, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(target)


def generate_temp_dir_path(parent: str, prefix: str) -> str:
    """Return a unique directory name relative to ``parent``, registered as deletable by :func:`delete_temp_dir`."""
    name = f"{prefix}{uuid4()}"
    _own_folders.add(f"{parent}/{name}")
    return name


def is_owned_temp_path(path: str) -> bool:
    """Return whether ``path`` or its direct parent was registered by :func:`generate_temp_dir_path`."""
    parent, _, name = path.rpartition("/")
    return path in _own_folders or (parent in _own_folders and name != "..")


def delete_temp_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory owned by this process. Raises ``PermissionError`` for any other path."""
    if not is_owned_temp_path(path):
        raise PermissionError(f"{path} was not made by this process")
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/{generate_temp_dir_path(parent, 'temporary-')}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _hadoop(spark: SparkSession) -> JavaPackage:
    return spark._jvm.org.apache.hadoop


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _sibling_temp_path(spark: SparkSession, location: JavaObject) -> JavaObject:
    return _hadoop(spark).fs.Path(location.getParent(), f".draft-{uuid4().hex}")
