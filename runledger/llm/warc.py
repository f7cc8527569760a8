"""Read and write WARC files (ISO 28500)."""

import base64
import gzip
import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm import task_files
from runledger.llm.archive_files import Record, read_block, read_records, split_http
from runledger.llm.batches import Batches, map_partitions
from runledger.sources.scratch import materialize

# Maps column names to WARC header field names.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}

_RECORD_SCHEMA = ", ".join(
    [*[f"{column} STRING" for column in FIELDS], "http_head BINARY", "payload BINARY"]
)
_HEADER_TO_COLUMN = {name.lower(): column for column, name in FIELDS.items()}
_SUPPORTED_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_GZIP_LEVEL = 4


def write_warc(records: DataFrame, path: str) -> list[str]:
    """Write WARC 1.1 files to a new directory, one per task with a gzip member per record, and return their paths.

    ``records`` needs a binary ``block`` column and may have any of the ``FIELDS``; null fields are omitted.
    The block's length and digest are computed here. Control characters in field values are replaced with
    spaces to prevent header injection.
    """
    output_dir = task_files.new_folder(records.sparkSession, path)
    block = F.coalesce("block", F.lit(b""))
    records = records.withColumn(
        "block_digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))
    )
    columns = {
        name: column for column, name in FIELDS.items() if column in records.columns
    }
    lines = [
        F.concat(F.lit(f"{name}: "), F.regexp_replace(columns[name], r"\p{Cntrl}", " "))
        for name in columns
    ]
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        *lines,
        F.format_string("Content-Length: %d", F.length(block)),
    )
    serialized = F.concat(
        header.cast("binary"), F.lit(b"\r\n\r\n"), block, F.lit(b"\r\n\r\n")
    )

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        file_name = task_files.get_task_file_name(".warc.gz")
        if first_batch is None:
            return
        with task_files.create(output_dir, file_name) as stream:
            for batch in chain([first_batch], batches):
                for record in batch["record"].to_pylist():
                    stream.write(gzip.compress(record, _GZIP_LEVEL, mtime=0))
        yield pa.record_batch({"name": [file_name]})

    file_names = materialize(
        map_partitions(
            records.select(serialized.alias("record")), write_partition, "name STRING"
        )
    )
    return sorted(f"{path}/{name}" for (name,) in file_names.collect())


def read_warc(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read one row per record: ``file``, the ``FIELDS``, and the block split into ``http_head`` (if any) and ``payload``.

    Corrupt data never fails the job. A record with a block digest mismatch has its ``error`` set. Each
    unparseable section produces one error row, and reading resumes at the next record.
    """
    return read_records(spark, paths, parse_warc, _RECORD_SCHEMA)


def parse_warc(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of one decompressed WARC file."""
    is_malformed = False
    while line := stream.readline():
        if line.isspace():
            continue
        fields = _read_fields(stream) if line.startswith(b"WARC/") else {}
        length = fields.get("content-length", "")
        was_malformed = is_malformed
        is_malformed = not (length.isdecimal() and len(length) <= 18)
        if not is_malformed:
            yield _build_record(fields, read_block(stream, int(length)))
        elif not was_malformed:
            yield {"error": "no record where one is due"}


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _build_record(fields: dict[str, str], block: bytes) -> Record:
    record = {
        _HEADER_TO_COLUMN[name]: value
        for name, value in fields.items()
        if name in _HEADER_TO_COLUMN
    }
    if not _matches_digest(block, record.get("block_digest", "")):
        record["error"] = "the block does not have its declared digest"
    is_http = record.get("content_type", "").startswith("application/http")
    return record | (split_http(block) if is_http else {"payload": block})


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    """Check ``block`` against a hex or Base32 digest. Missing digests and unsupported algorithms pass unchecked."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _SUPPORTED_DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
