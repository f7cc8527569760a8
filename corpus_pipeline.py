"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``. It receives the previous stage's full output and
loads any additional tables from ``sf_dir``. All stages except the last preserve their input columns.

Null and empty texts never match other texts and have no passages to remove, so only the toxicity model's
bias determines whether they are kept; they produce no token ids. Duplicate rows are removed in the second
stage. Nulls in other columns pass through, and an empty corpus produces an empty result. This module is
part of ``runledger.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from runledger.llm import decontamination, near_duplicates, substrings, toxicity
from runledger.llm.queries import is_held_out, round_trip_digests
from runledger.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from runledger.sources.scratch import stores_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model, excluding held-out labels, and drop the documents it classifies as toxic."""
    model = toxicity.train(docs, LABELS.load(spark, sf_dir).filter(~is_held_out()))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages from all but the first document containing them, and drop emptied documents."""
    return substrings.remove_repeated_passages(
        docs, length="n_chars" if "n_chars" in docs.columns else None
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return round_trip_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is stored as Parquet under ``spark.checkpoint.dir``."""
    return _run_stages(spark, sf_dir, len(STAGES))


@stores_result
def _run_stages(spark: SparkSession, sf_dir: str, count: int) -> DataFrame:
    """Run the first ``count`` stages. Storing the output frees intermediate results, so they do not accumulate."""
    _, stage = STAGES[count - 1]
    docs = (
        _run_stages(spark, sf_dir, count - 1)
        if count > 1
        else DOCUMENTS.load(spark, sf_dir)
    )
    return stage(spark, docs, sf_dir)
