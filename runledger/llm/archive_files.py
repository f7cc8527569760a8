"""Read files of length-prefixed records, as used by both the ARC and WARC formats."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runledger.llm.batches import BATCH_BYTES, Batches, map_partitions
from runledger.sources.tables import create_empty_df

Record = dict[str, Any]

_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_RECORD_OVERHEAD_BYTES = 512


def read_records(
    spark: SparkSession,
    paths: str | list[str],
    parse: Callable[[BinaryIO], Iterator[Record]],
    schema: str,
) -> DataFrame:
    """Read plain or gzipped files with ``parse``, tagging each record with its source ``file``.

    A truncated or corrupt file ends with an ``error`` row. Spark loads the files, so they can be in any
    storage it supports and are limited to 2 GB each. A task holds the raw file in memory and decompresses
    it one record at a time.
    """
    full_schema = f"file STRING, {schema}, error STRING"
    if not paths:
        return create_empty_df(spark, StructType.fromDDL(full_schema))
    arrow_schema = to_arrow_schema(StructType.fromDDL(full_schema))

    def parse_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _parse_records(content.as_py(), parse):
                    buffer.append(record | {"file": path})
                    buffered_bytes += (
                        len(record.get("payload", b"")) + _RECORD_OVERHEAD_BYTES
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    files_df = spark.read.format("binaryFile").load(paths).select("path", "content")
    return map_partitions(files_df, parse_files, full_schema)


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, or raise ``EOFError``.

    Reads in chunks so that a corrupt length cannot trigger a huge allocation.
    """
    chunks = []
    while length:
        chunks.append(stream.read(min(length, BATCH_BYTES)))
        if not chunks[-1]:
            raise EOFError(f"a record lacks {length} of its declared bytes")
        length -= len(chunks[-1])
    return b"".join(chunks)


def split_http(block: bytes) -> Record:
    """Split an HTTP response into ``http_head`` (including the blank line) and ``payload``.

    Any other block is returned whole as the payload.
    """
    separator = _END_OF_HTTP_HEAD.search(block) if block.startswith(b"HTTP/") else None
    return (
        {"http_head": block[: separator.end()], "payload": block[separator.end() :]}
        if separator
        else {"payload": block}
    )


def _parse_records(
    content: bytes, parse: Callable[[BinaryIO], Iterator[Record]]
) -> Iterator[Record]:
    stream = io.BytesIO(content)
    try:
        yield from parse(
            gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield {"error": f"the file breaks off: {exc}"}
