"""Reader for versions 1 and 2 of the ARC format, the predecessor of WARC.

A record consists of a header line, a content block of the declared byte length, and a line break. The first
record describes the file and declares its version, which determines the fields of all subsequent headers.
"""

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from runledger.llm.archive_files import Record, read_block, read_records, split_http

DESCRIPTION_SCHEME = "filedesc:"

_RECORD_SCHEMA = """offset BIGINT, version INT, url STRING, ip STRING, captured_at TIMESTAMP, content_type STRING,
             result_code STRING, checksum STRING, location STRING, http_head BINARY, payload BINARY"""

# Header fields for each ARC version. Some crawlers wrote URLs and content types containing spaces.
_SHARED_FIELDS_PATTERN = r"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:-]+) (?P<date>[0-9]{12,17}) (?P<content_type>.{0,255}?) "
_VERSION_2_FIELDS_PATTERN = (
    r"(?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) [0-9]+ \S+ "
)
_LENGTH_PATTERN = r"(?P<length>[0-9]{1,18})"
_HEADER_PATTERNS = {
    2: re.compile(_SHARED_FIELDS_PATTERN + _VERSION_2_FIELDS_PATTERN + _LENGTH_PATTERN),
    1: re.compile(_SHARED_FIELDS_PATTERN + _LENGTH_PATTERN),
}


def read_arc(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read ARC records with their ``file``, uncompressed ``offset``, header fields, ``http_head`` and ``payload``.

    Fields written as ``-`` or not defined in the file's version are null. Corrupt data never fails the job:
    each unparseable section produces one row with an ``error``, and parsing resumes at the next header line.
    """
    return read_records(spark, paths, parse_arc, _RECORD_SCHEMA)


def parse_arc(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream of one or more concatenated ARC files."""
    version, is_resyncing = None, False
    while line := stream.readline():
        if line.isspace():
            continue
        offset = stream.tell() - len(line)
        is_file_header = line.startswith(DESCRIPTION_SCHEME.encode())
        header = _parse_header(line, None if is_file_header else version)
        if header is None and not is_resyncing:
            yield {"offset": offset, "error": "no header line where one is due"}
        is_resyncing = header is None
        if header:
            block = read_block(stream, int(header.pop("length")))
            if is_file_header:
                version = {b"1 ": 1, b"2 ": 2}.get(block[:2])
            yield header | split_http(block) | {"offset": offset}


def _parse_header(line: bytes, version: int | None) -> Record | None:
    """Parse a header line as ``version``, trying each version if it is unknown. Return None if the line is invalid."""
    text = line.decode(errors="replace").rstrip("\r\n")
    for candidate in [version] if version else _HEADER_PATTERNS:
        match = _HEADER_PATTERNS[candidate].fullmatch(text)
        if match and (captured_at := _parse_date(match["date"])):
            fields = {
                name: value
                for name, value in match.groupdict().items()
                if value != "-" and name != "date"
            }
            return fields | {
                "url": match["url"],
                "version": candidate,
                "captured_at": captured_at,
            }
    return None


def _parse_date(digits: str) -> datetime | None:
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}").replace(
            tzinfo=timezone.utc
        )
    except ValueError:
        return None
