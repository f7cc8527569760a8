"""Quality filtering with native column expressions: per-document statistics and per-host boilerplate removal.

Menus, footers and notices appear as lines repeated across many documents from the same host. These lines
are removed, and documents with too little remaining text are rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.documents import with_document_key
from runledger.llm.expressions import WORD_PATTERN, bind, shingle_hashes, words
from runledger.operators.joins import (
    broadcast_if_small,
    join_lookup_by_size,
    join_null_safe,
)
from runledger.sources.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5
_ROW_KEY_COLUMNS = ["doc_id", "host", "content"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`apply_quality_rules`.

    Attributes:
        min_words: Minimum word count, both before and after boilerplate removal.
        max_repeat_percent: Maximum percentage of a document's words covered by repeated 5-grams.
        max_line_documents: A line is boilerplate only if it appears in more than this many of a host's documents.
        max_line_share: A boilerplate line must also appear in more than this fraction of the host's documents.
        min_left_percent: A document is flagged ``depleted`` if less than this percentage of its words remains.
        max_spared_documents: Cap on the document count threshold derived from ``max_line_share``,
            regardless of host size.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 3
    max_line_share: float = 0.002
    min_left_percent: int = 50
    max_spared_documents: int = 20


def apply_quality_rules(
    docs: DataFrame, host_column: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each row and remove per-host boilerplate from its text.

    Returns ``doc_id``, the fields of :func:`text_statistics` for the original text, ``base_failed``
    (too short or too repetitive), ``n_removed_lines``, ``n_removed_words``, ``depleted``, ``kept`` and
    the remaining ``text``.

    Line comparison ignores case, spacing and numeric values; blank lines are always kept. Rows with
    identical text count as one document, so duplicates never inflate a line's document frequency.
    Rows with a null host are grouped together. Null and empty texts have no words and fail.
    """
    keyed_docs = with_document_key(
        docs, F.xxhash64(host_column).alias("host")
    ).withColumn("content", F.xxhash64("text"))
    boilerplate = materialize(_find_boilerplate_lines(keyed_docs, rules))
    with_stats = keyed_docs.withColumn(
        "statistics", text_statistics(F.col("text"))
    ).select(*_ROW_KEY_COLUMNS, "text", "statistics.*")

    n_words = F.col("n_words")
    n_removed_words = F.zeroifnull("removed_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    n_remaining_words = n_words - n_removed_words
    is_depleted = (n_removed_words > 0) & (
        (n_remaining_words < rules.min_words)
        | (100 * n_remaining_words < rules.min_left_percent * n_words)
    )
    return join_null_safe(
        with_stats, broadcast_if_small(boilerplate), _ROW_KEY_COLUMNS, "left"
    ).select(
        *with_stats.drop("host", "content", "text").columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        F.zeroifnull(F.array_size("removed_lines"))
        .cast("bigint")
        .alias("n_removed_lines"),
        n_removed_words.alias("n_removed_words"),
        is_depleted.alias("depleted"),
        _remove_lines(F.col("text"), F.col("removed_lines")).alias("text"),
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of statistics for a non-null text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by repeated 5-grams).
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_stats(word_array: Column) -> Column:
        fields = {
            "n_words": F.size(word_array),
            "word_chars": F.length(F.concat_ws("", word_array)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind(lines, _count_duplicates),
            "n_repeat_words": bind(
                shingle_hashes(word_array, REPEAT_NGRAM_SIZE), _count_words_in_repeats
            ),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in fields.items()]
        )

    return bind(words(text), compute_stats)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, given the n-gram hashes in text order.

    Sorting by hash makes duplicates adjacent. Each repeated n-gram contributes its words only up to the
    start of the next one, so overlaps are not double-counted.
    """

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, index - 1)["hash"],
                F.get(sorted_ngrams, index + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda total, count: total + count)

    ngrams = F.transform(
        windows,
        lambda ngram_hash, start: F.struct(
            ngram_hash.alias("hash"), start.alias("start")
        ),
    )
    return F.when(_count_duplicates(windows) == 0, 0).otherwise(
        bind(bind(F.sort_array(ngrams), find_repeated_starts), count_covered_words)
    )


def _find_boilerplate_lines(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line numbers (``removed_lines``) and word count (``removed_words``) per affected row."""
    lines = materialize(_hash_lines(docs))
    doc_count = F.count_distinct("content")
    frequent_lines = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
    frequent_lines = materialize(
        frequent_lines.filter(F.col("documents") > rules.max_line_documents)
    )
    host_counts = materialize(
        lines.groupBy("host").agg(doc_count.alias("host_documents"))
    )
    host_threshold = F.least(
        rules.max_line_share * F.col("host_documents"),
        F.lit(rules.max_spared_documents),
    )
    is_boilerplate = F.col("documents") > host_threshold
    boilerplate = materialize(
        join_lookup_by_size(frequent_lines, host_counts, ["host"])
        .filter(is_boilerplate)
        .select("host", "line")
    )

    matched_lines = (
        join_lookup_by_size(lines, boilerplate, ["host", "line"])
        .select(*_ROW_KEY_COLUMNS, "number", "n_words")
        .distinct()
    )
    return matched_lines.groupBy(*_ROW_KEY_COLUMNS).agg(
        F.collect_list("number").alias("removed_lines"),
        F.sum("n_words").alias("removed_words"),
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its ``number``, ``n_words`` and normalized text hash (``line``)."""
    single_spaced = F.regexp_replace(
        F.lower("text"), r"[ \t\x0B-\r]{2,}|[\t\x0B-\r]", " "
    )
    normalized = F.regexp_replace(single_spaced, "[0-9]+", "0")
    lines = docs.select(
        *_ROW_KEY_COLUMNS,
        F.posexplode(F.split(normalized, "\n")).alias("number", "padded"),
    )
    line = F.trim("padded")
    n_words = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
    return lines.filter(line != "").select(
        *_ROW_KEY_COLUMNS,
        "number",
        n_words.alias("n_words"),
        F.xxhash64(line).alias("line"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.concat_ws(
            "\n", F.transform(remaining_indices, lambda index: lines[index])
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        bind(F.split(text, "\n"), join_remaining_lines)
    )
