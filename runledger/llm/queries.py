"""Queries that run each operator with its production settings, as functions of ``(spark, data_dir)``.

``data_dir`` is read-only. Queries that write files use a new directory under
``spark.checkpoint.dir`` and return the data read back from it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm import (
    bpe,
    decontamination,
    licenses,
    near_duplicates,
    quality,
    sharding,
    substrings,
    token_store,
    toxicity,
)
from runledger.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from runledger.sources.scratch import scratch_path

EOS_TOKEN_ID = 2
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def is_held_out() -> Column:
    """Flag the held-out third of documents, whose labels must not be used for training. Null ids are not held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def round_trip_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode each text, returning the packed ``ids`` and SHA-256 digests of the ids and decoded text."""
    return bpe.encode_documents(docs, packed=True, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return round_trip_digests(DOCUMENTS.load(spark, data_dir)).drop("ids")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document, their positions, and the most restrictive category."""
    return licenses.scan_licenses(DOCUMENTS.load(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = DOCUMENTS.load(spark, data_dir)
    model = toxicity.train(docs, LABELS.load(spark, data_dir).filter(~is_held_out()))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_documents(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and how closely they match."""
    return decontamination.contamination_report(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_duplicates.near_duplicate_groups(DOCUMENTS.load(spark, data_dir))


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's token offset, token count and checksum."""
    path = scratch_path(spark)
    token_store.write_token_store(DOCUMENTS.load(spark, data_dir), path, EOS_TOKEN_ID)
    stored_df = token_store.read_token_store(spark, path, packed=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it is kept after removing per-source boilerplate lines."""
    return quality.apply_quality_rules(DOCUMENTS.load(spark, data_dir)).drop("text")


def jump_hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 40 shards and return each one's shard and slot, plus its shard if one more is added."""
    stored_df = sharding.write_shards(
        DOCUMENTS.load(spark, data_dir), scratch_path(spark), NUM_SHARDS
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return stored_df.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.compute_shard_id(stored_df, NUM_SHARDS + 1).alias("grown_shard"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already occurred in the same or an earlier document."""
    return substrings.deduplicate_substrings(DOCUMENTS.load(spark, data_dir))
