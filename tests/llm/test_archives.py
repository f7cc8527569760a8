"""Tests for ARC to WARC conversion. All archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import io
import uuid
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from runledger.llm.arc import parse_arc
from runledger.llm.arc_conversion import REVISIT_PROFILE, convert_arc_to_warc
from runledger.llm.warc import parse_warc, read_warc, write_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that mimics both ARC and WARC record headers and is not valid UTF-8.
FAKE_HEADER_PAYLOAD = (
    b"\n\nhttp://trap.example/ 192.0.2.9 19990101000000 text/html 5\nWARC/1.1\r\n\r\n\xff\x00"
    * 2
)


def record(
    version: int,
    url: str,
    block: bytes,
    date: str = "19961104142103",
    kind: str = "text/html",
) -> bytes:
    v2_fields = "200 - http://moved.example/ 0 old.arc " if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind} {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_filedesc_record(version: int) -> bytes:
    return record(
        version,
        "filedesc://old.arc",
        f"{version} 0 Example\nURL and so on\n".encode(),
        kind="text/plain",
    )


@pytest.mark.parametrize("version", [1, 2])
def test_parses_arc_headers_by_version(version):
    content = make_filedesc_record(version) + record(
        version,
        "http://a.example/x y",
        HTTP_HEADER + FAKE_HEADER_PAYLOAD,
        kind="text/html; charset=x",
    )
    _, capture = parse_arc(io.BytesIO(content))
    assert (capture["url"], capture["content_type"]) == (
        "http://a.example/x y",
        "text/html; charset=x",
    )
    assert (capture["version"], capture["http_head"], capture["payload"]) == (
        version,
        HTTP_HEADER,
        FAKE_HEADER_PAYLOAD,
    )
    assert (
        capture.get("location") == {1: None, 2: "http://moved.example/"}[version]
        and "checksum" not in capture
    )
    assert capture["offset"] == len(make_filedesc_record(version))


def test_parsing_continues_after_corrupt_records():
    valid = record(1, "http://a.example/", b"ok")
    bad_date = record(1, "http://b.example/", b"x", date="19961399000000")
    records = list(
        parse_arc(
            io.BytesIO(
                make_filedesc_record(1)
                + b"junk\nmore junk\n"
                + valid
                + bad_date
                + valid
            )
        )
    )
    assert [entry.get("payload", "error") for entry in records[1:]] == [
        "error",
        b"ok",
        "error",
        b"ok",
    ]


def test_conversion_preserves_captures_and_deduplicates_payloads(spark, tmp_path):
    long_payload = bytes(range(256)) * 20_000
    v1_records = [
        record(
            1,
            "http://late.example/",
            HTTP_HEADER + FAKE_HEADER_PAYLOAD,
            date="20010203040506",
        ),
        record(1, "http://long.example/", HTTP_HEADER + long_payload),
        record(1, "dns:a.example", b"a.example. A 192.0.2.1", kind="text/dns"),
        record(1, "http://empty.example/", HTTP_HEADER),
        *[record(1, "http://small.example/", HTTP_HEADER + b"x" * 99)] * 2,
        *[record(1, "http://twin.example/", HTTP_HEADER + b"x" * 100)] * 2,
        record(1, "http://cut.example/", HTTP_HEADER + FAKE_HEADER_PAYLOAD)[:-20],
    ]
    v2_records = [
        make_filedesc_record(2),
        record(2, "http://early.example/a b", HTTP_HEADER + FAKE_HEADER_PAYLOAD),
    ]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/1.arc").write_bytes(
        b"".join([make_filedesc_record(1), *v1_records])
    )
    (tmp_path / "arc/2.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    conversion = convert_arc_to_warc(
        spark, str(tmp_path / "arc"), str(tmp_path / "warc")
    )
    records = read_warc(spark, str(tmp_path / "warc")).collect()
    by_url = {row.url: row for row in records}

    assert [Path(row.file).name for row in conversion.damaged.collect()] == ["1.arc"]
    assert len({row.record_id for row in records}) == len(records) == 11 and not any(
        row.error for row in records
    )
    assert sorted(row.url for row in records if row.record_type == "revisit") == [
        "http://late.example/",
        "http://twin.example/",
    ]
    assert (by_url[None].record_type, by_url["dns:a.example"].record_type) == (
        "warcinfo",
        "resource",
    )
    assert (
        by_url["http://long.example/"].payload,
        by_url["http://empty.example/"].payload,
    ) == (long_payload, b"")

    original = by_url["http://early.example/a%20b"]
    revisit = by_url["http://late.example/"]
    source_uri = f"file:{tmp_path}/arc/2.arc.gz#{len(make_filedesc_record(2))}"
    assert original.record_id == f"<{uuid.uuid5(uuid.NAMESPACE_URL, source_uri).urn}>"
    assert (original.date, original.ip, original.payload) == (
        "1996-11-04T14:21:03Z",
        "192.0.2.1",
        FAKE_HEADER_PAYLOAD,
    )
    assert (revisit.refers_to, revisit.refers_to_url, revisit.refers_to_date) == (
        original.record_id,
        original.url,
        original.date,
    )
    assert (revisit.profile, revisit.http_head, revisit.payload) == (
        REVISIT_PROFILE,
        HTTP_HEADER,
        b"",
    )
    assert (
        revisit.payload_digest
        == original.payload_digest
        == f"sha256:{hashlib.sha256(FAKE_HEADER_PAYLOAD).hexdigest()}"
    )

    first_member = zlib.decompressobj(31).decompress(
        Path(conversion.files[0]).read_bytes()
    )
    assert first_member.startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    ) and first_member.endswith(b"on\n\r\n\r\n")


def test_precedence_selects_response_with_nulls_last(spark, tmp_path):
    captures = [
        record(1, f"http://a.example/{name}", HTTP_HEADER + FAKE_HEADER_PAYLOAD)
        for name in ("none", "30", "4")
    ]
    (tmp_path / "a.arc").write_bytes(b"".join(captures))
    url_suffix = F.substring_index("url", "/", -1).try_cast("int")
    conversion = convert_arc_to_warc(
        spark, str(tmp_path / "a.arc"), str(tmp_path / "warc"), precedence=url_suffix
    )
    responses = read_warc(spark, conversion.files).filter("record_type = 'response'")
    assert [row.url for row in responses.collect()] == ["http://a.example/4"]


def test_sanitizes_line_breaks_in_header_fields(spark, tmp_path):
    schema = "record_type STRING, url STRING, ip STRING, block BINARY, record STRING"
    records = spark.createDataFrame(
        [("resource", "a\r\n\r\nb", None, None, "extra")], schema
    )
    (row,) = read_warc(spark, write_warc(records, str(tmp_path / "warc"))).collect()
    assert (row.url, row.ip, row.payload, row.error) == ("a    b", None, b"", None)


def test_parses_and_validates_third_party_warc_records():
    header = b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Target-URI: a\r\n\tb\r\nContent-Length: 3\r\n"
    digest = b"WARC-Block-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n\r\n"
    content = (
        header + digest + b"abc\r\n\r\njunk\r\n" + header + digest + b"abd\r\n\r\n"
    )
    valid, malformed, bad_digest = parse_warc(io.BytesIO(content))
    assert (valid["record_type"], valid["url"], valid["payload"]) == (
        "metadata",
        "a b",
        b"abc",
    )
    assert (
        "error" not in valid
        and "no record" in malformed["error"]
        and "digest" in bad_digest["error"]
    )


def test_handles_empty_file_list(spark, tmp_path):
    conversion = convert_arc_to_warc(spark, [], str(tmp_path / "warc"))
    assert conversion.files == [] and read_warc(spark, conversion.files).collect() == []
