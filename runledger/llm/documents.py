"""Build document keys and join per-document results back to the source rows.

Ids may be null or duplicated, so a document is identified by ``KEY_COLUMNS``: its id and a short hash of
its text. Operators work on these keys for as long as possible to avoid shuffling the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.operators.joins import broadcast_if_small

KEY_COLUMNS = ["doc_id", "variant"]
KEY_SCHEMA = "doc_id BIGINT, variant INT"


def with_document_key(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``KEY_COLUMNS``, ``text`` and any ``extra_columns``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        _doc_id().alias("doc_id"),
        _text_hash().alias("variant"),
        text.alias("text"),
        *extra_columns
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def attach(
    docs: DataFrame, results_df: DataFrame, column_name: str, how: str
) -> DataFrame:
    """Join ``results_df``, which must have at most one row per document key, to ``docs`` as the struct ``column_name``."""
    result = F.col(column_name)
    join_condition = _doc_id().eqNullSafe(result["doc_id"]) & (
        _text_hash() == result["variant"]
    )
    return docs.join(
        results_df.select(F.struct("*").alias(column_name)), join_condition, how
    )


def without(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialized ``keys_df``, which is broadcast if small to avoid shuffling the text."""
    return attach(
        docs,
        broadcast_if_small(keys_df.select(*KEY_COLUMNS)),
        unique_column_name(docs, "key"),
        "left_anti",
    )


def _doc_id() -> Column:
    return F.col("doc_id").cast("bigint")


def _text_hash() -> Column:
    return F.hash(F.coalesce(F.col("text").cast("string"), F.lit("")))
