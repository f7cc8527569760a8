"""Convert ARC files to WARC, deduplicating repeated payloads.

ARC has no record ids, record types or digests, so they are derived from the available fields. The
conversion is deterministic: the same files always produce the same records.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.arc import DESCRIPTION_SCHEME, read_arc
from runledger.llm.warc import write_warc
from runledger.operators.joins import broadcast_if_small, join_lookup_by_size
from runledger.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The namespace of name-based UUIDs for URLs, from RFC 4122.
_URL_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")


@dataclass(frozen=True)
class ConversionResult:
    """The output WARC paths (``files``) and each corrupt section's ``file``, ``offset`` and ``error`` (``damaged``)."""

    files: list[str]
    damaged: DataFrame


def convert_arc_to_warc(
    spark: SparkSession,
    arc_paths: str | list[str],
    warc_path: str,
    precedence: Column | str = "captured_at",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> ConversionResult:
    """Write one WARC record per ARC record to the new directory ``warc_path``.

    File descriptions become ``warcinfo``, HTTP captures ``response``, and all other captures ``resource``.
    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first keeps its
    payload and the rest become ``revisit`` records with only their HTTP headers. They are ordered by ascending
    ``precedence``, an expression over the columns of :func:`read_arc`, with nulls last and ties broken by
    file and offset.

    Empty payloads get no special handling, and duplicate records get distinct ids. Corrupt sections are
    skipped and reported. Empty input produces no files.
    """
    arc_df = read_arc(spark, arc_paths).withColumns(_build_warc_fields())
    record_ref = F.struct("file", "offset", "record_id", "url", "date")
    rank = F.struct(
        F.isnull(precedence).alias("is_last"),
        F.array(precedence).alias("order"),
        record_ref.alias("place"),
    )
    metadata_columns = [
        rank.alias("rank"),
        "record_type",
        "payload_digest",
        F.length("payload").alias("bytes"),
        "error",
    ]
    metadata_df = materialize(arc_df.select(*metadata_columns))

    responses_df = metadata_df.filter(
        (F.col("record_type") == "response") & (F.col("bytes") >= min_revisit_bytes)
    )
    revisits_df = broadcast_if_small(materialize(_find_revisits(responses_df)))
    records_df = arc_df.filter(F.col("error").isNull()).join(
        revisits_df, "record_id", "left"
    )
    is_revisit = F.col("refers_to").isNotNull()
    full_block = F.concat(F.coalesce("http_head", F.lit(b"")), "payload")
    output_columns = {
        "record_type": F.when(is_revisit, "revisit").otherwise(F.col("record_type")),
        "profile": F.when(is_revisit, REVISIT_PROFILE),
        "block": F.when(is_revisit, F.col("http_head")).otherwise(full_block),
    }
    corrupt_df = metadata_df.filter(F.col("error").isNotNull()).select(
        "rank.place.file", "rank.place.offset", "error"
    )
    return ConversionResult(
        write_warc(records_df.withColumns(output_columns), warc_path), corrupt_df
    )


def _build_warc_fields() -> dict[str, Column]:
    """Return the column expressions that derive WARC fields from an ARC record."""
    is_file_header = F.col("url").startswith(DESCRIPTION_SCHEME)
    is_http = F.col("http_head").isNotNull()
    utc_timestamp_json = F.to_json(
        F.array("captured_at"),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssX"},
    )
    return {
        "record_type": F.when(is_file_header, "warcinfo")
        .when(is_http, "response")
        .otherwise("resource"),
        "record_id": _uuid5_record_id(F.concat_ws("#", "file", "offset")),
        "date": F.btrim(utc_timestamp_json, F.lit('["]')),
        "url": F.when(~is_file_header, F.replace("url", F.lit(" "), F.lit("%20"))),
        "ip": F.when(~F.col("ip").isin("0", "0.0.0.0") & ~is_file_header, F.col("ip")),
        "payload_digest": F.when(
            ~is_file_header, F.concat(F.lit("sha256:"), F.sha2("payload", 256))
        ),
        "content_type": F.when(is_http, "application/http;msgtype=response").otherwise(
            F.col("content_type")
        ),
    }


def _uuid5_record_id(name: Column) -> Column:
    """Return the version 5 UUID of ``name``, formatted as a WARC record id."""
    hex_digest = F.sha1(F.concat(F.lit(_URL_NAMESPACE), name.cast("binary")))
    variant = F.translate(hex_digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    groups = [
        hex_digest.substr(start, length)
        for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    ]
    return F.format_string(
        "<urn:uuid:%s-%s-5%s-%s%s-%s>", *groups[:3], variant, *groups[3:]
    )


def _find_revisits(responses_df: DataFrame) -> DataFrame:
    """Return the ``record_id`` of each response with a duplicate payload, and references to the first occurrence."""
    payloads_df = responses_df.groupBy("payload_digest").agg(
        F.count("*").alias("copies"), F.min("rank").alias("first")
    )
    duplicates_df = join_lookup_by_size(
        responses_df,
        materialize(payloads_df.filter(F.col("copies") > 1)),
        ["payload_digest"],
    )
    return duplicates_df.filter(
        F.col("rank.place.record_id") != F.col("first.place.record_id")
    ).select(
        "rank.place.record_id",
        F.col("first.place.record_id").alias("refers_to"),
        F.col("first.place.url").alias("refers_to_url"),
        F.col("first.place.date").alias("refers_to_date"),
    )
