"""Parquet input tables for the corpus queries."""

from runledger.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)

# Binary labels (0 or 1) for a subset of the documents.
LABELS = Table("labels", "doc_id BIGINT, quality INT, toxic INT")

# Evaluation items that must be excluded from training data.
BENCHMARK = Table("benchmark", "item_id BIGINT, text STRING")

# Raw web pages.
PAGES = Table("pages", "page_id BIGINT, url STRING, html STRING")
