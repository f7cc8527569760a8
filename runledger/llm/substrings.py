"""Substring deduplication within and across documents, using content-defined chunking.

Chunks are deduplicated by digest. Adjacent chunks whose first occurrences are also adjacent are merged
into a match, and a long enough match is a duplicate passage on its own. Passages rarely start or end on
a chunk boundary, though, so the few word windows that cross the ends of a match are also deduplicated,
both at the match and at its first occurrence. This makes the result exact at the word level, using a
fraction of the rows that a sliding window at every word would need.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.batches import map_batches
from runledger.llm.chunking import CONTEXT, RollingHash
from runledger.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    attach,
    with_document_key,
    unique_column_name,
)
from runledger.llm.expressions import WORD_PATTERN, bind
from runledger.llm.words import Words
from runledger.operators.joins import broadcast_if_small, join_lookup
from runledger.sources.scratch import materialize, stores_result

MIN_WORDS = 50

_SPAN_SCHEMA = f"{KEY_SCHEMA}, start INT, stop INT, digest BIGINT"
_PADDED_WORD_PATTERN = rf"[\x20\x09-\x0D]*+{WORD_PATTERN}[\x20\x09-\x0D]*"


def deduplicate_substrings(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_removed_words`` and ``removed_spans`` for each row.

    A word and its trailing whitespace are removed if and only if it is part of ``min_words`` consecutive words
    that also occur in an earlier document, or entirely before them in the same one. Overlapping occurrences
    do not count as duplicates, so a text that repeats a single phrase keeps its first passage.
    Words are matched exactly using 64-bit digests, ignoring the whitespace between them. Spans are
    half-open ranges of word offsets, ``[start, stop)``.

    Documents are ordered by id, nulls first, then by text hash. Duplicate rows count as one document.
    Texts with nothing to remove, including null and empty ones, are returned unchanged.
    """
    texts_df = docs.select("doc_id", "text")
    spans = F.coalesce("repeats.spans", F.array())
    num_removed = F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return attach(
        texts_df,
        broadcast_if_small(_find_duplicate_spans(docs, min_words)),
        "repeats",
        "left",
    ).select(
        "doc_id",
        _remove_spans(F.col("text"), F.col("repeats.spans")).alias("text"),
        num_removed.alias("n_removed_words"),
        spans.alias("removed_spans"),
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, length: str | None = None
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`deduplicate_substrings`, preserving all input columns.

    Rows with every word removed are dropped. If ``length`` names a column, modified rows get their new character count in it.
    """
    duplicates_col = unique_column_name(docs, "repeats")
    spans = F.col(duplicates_col)["spans"]
    joined_df = attach(
        docs,
        broadcast_if_small(_find_duplicate_spans(docs, min_words)),
        duplicates_col,
        "left",
    )
    is_full_duplicate = (spans[0]["start"] == 0) & (
        spans[0]["stop"] == F.regexp_count("text", F.lit(WORD_PATTERN))
    )
    deduped_df = joined_df.filter(spans.isNull() | ~is_full_duplicate).withColumn(
        "text", _remove_spans(F.col("text"), spans)
    )
    if length:
        deduped_df = deduped_df.withColumn(
            length, F.when(spans.isNull(), F.col(length)).otherwise(F.length("text"))
        )
    return deduped_df.drop(duplicates_col)


@stores_result
def _find_duplicate_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the sorted, disjoint ``spans`` to remove from each document that has duplicate passages."""
    # This horizon puts a passage's first and last chunk boundaries at least a third of its length apart.
    horizon = (min_words - CONTEXT + 1) // 3
    if horizon < 2:
        raise ValueError(
            f"Passages of {min_words} words are too short to be found by chunks"
        )
    keyed_df = with_document_key(docs)
    matches_df = _merge_consecutive_chunks(keyed_df, horizon)
    texts_df = attach(
        keyed_df,
        materialize(_find_boundary_ranges(matches_df, min_words, horizon)),
        "edges",
        "inner",
    )
    windows_df = map_batches(
        texts_df.select(*KEY_COLUMNS, "text", "edges.ranges"),
        partial(_windows, length=min_words),
        _SPAN_SCHEMA,
    )
    long_matches_df = matches_df.filter(F.col("stop") - F.col("start") >= min_words)
    is_duplicate = (F.struct(*KEY_COLUMNS) != F.col("source")) | (
        F.col("shift") <= -min_words
    )
    chunk_spans_df, window_spans_df = (
        candidates_df.filter(is_duplicate).select(*KEY_COLUMNS, "start", "stop")
        for candidates_df in (long_matches_df, _with_first_occurrence(windows_df))
    )
    return _merge_spans(chunk_spans_df.union(window_spans_df))


def _with_first_occurrence(spans_df: DataFrame) -> DataFrame:
    """Return spans whose digest occurs at multiple locations, with the first one's ``source`` and the ``shift`` to it."""
    spans_df = materialize(spans_df)
    location = F.struct(
        F.struct(*KEY_COLUMNS).alias("source"), F.col("start").alias("origin")
    )
    digests_df = spans_df.groupBy("digest").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    first_seen_df = materialize(
        digests_df.filter(F.col("first") != F.col("last")).select("digest", "first.*")
    )
    shift = F.col("origin") - F.col("start")
    return join_lookup(spans_df, first_seen_df, ["digest"]).select(
        *KEY_COLUMNS, "start", "stop", "source", shift.alias("shift")
    )


@stores_result
def _merge_consecutive_chunks(rows: DataFrame, horizon: int) -> DataFrame:
    """Merge adjacent duplicate chunks with the same source and shift. ``run_stop`` is the run's end across all sources."""
    chunks_df = materialize(
        map_batches(rows, partial(_chunk_batch, horizon=horizon), _SPAN_SCHEMA)
    )
    duplicate_digests_df = materialize(
        chunks_df.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    duplicates_df = _with_first_occurrence(
        join_lookup(chunks_df, duplicate_digests_df, ["digest"])
    )

    doc_window = Window.partitionBy(*KEY_COLUMNS).orderBy("start")
    is_adjacent = F.lag("stop").over(doc_window) == F.col("start")
    is_aligned = F.lag(F.struct("source", "shift")).over(doc_window) == F.struct(
        "source", "shift"
    )

    def get_group_start(continues_group: Column) -> Column:
        return F.max(F.when(continues_group, None).otherwise(F.col("start"))).over(
            doc_window
        )

    group_starts = {
        "run": get_group_start(is_adjacent),
        "stretch": get_group_start(is_adjacent & is_aligned),
    }
    grouped = (
        duplicates_df.distinct()
        .withColumns(group_starts)
        .groupBy(*KEY_COLUMNS, "run", "stretch", "source", "shift")
    )
    matches_df = grouped.agg(F.max("stop").alias("stop")).withColumnRenamed(
        "stretch", "start"
    )
    matches_df = matches_df.withColumn(
        "run_stop", F.max("stop").over(Window.partitionBy(*KEY_COLUMNS, "run"))
    )
    return matches_df.filter(
        (F.struct(*KEY_COLUMNS) != F.col("source")) | (F.col("shift") != 0)
    ).drop("run")


def _find_boundary_ranges(
    matches_df: DataFrame, min_words: int, horizon: int
) -> DataFrame:
    """Return each document's ``ranges`` of candidate start offsets for duplicate windows not contained in a match.

    The first complete chunk of such a window is within ``horizon + CONTEXT`` words of its start and belongs
    to a match. Duplicate chunks continue from there to within ``horizon`` words of the window's end.
    """
    start = F.col("start")
    stop = F.col("stop")
    max_start = F.col("run_stop") + horizon - min_words

    def build_range(first: Column, last: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"))

    left_range = build_range(start - horizon - CONTEXT, F.least(start - 1, max_start))
    right_range = build_range(
        F.greatest(start, stop - min_words + 1), F.least(stop - 1, max_start)
    )
    ranges_df = matches_df.select(
        "*", F.inline(F.array(left_range, right_range))
    ).filter(F.col("first") <= F.col("last"))
    match_ranges_df = ranges_df.select(
        *KEY_COLUMNS, build_range(F.col("first"), F.col("last")).alias("range")
    )
    source_ranges_df = ranges_df.select(
        "source.*",
        build_range(F.col("first") + F.col("shift"), F.col("last") + F.col("shift")),
    )
    return (
        match_ranges_df.union(source_ranges_df)
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_set("range").alias("ranges"))
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a ``spans`` array.

    Sorting the starts and stops independently does not change which words are covered.
    """
    doc_spans_df = spans_df.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    bounds_df = doc_spans_df.select(
        *KEY_COLUMNS,
        F.sort_array("spans.start").alias("starts"),
        F.sort_array("spans.stop").alias("stops"),
    )
    starts = F.filter(
        "starts",
        lambda start, index: (index == 0) | (start > F.get("stops", index - 1)),
    )
    stops = F.filter(
        "stops",
        lambda stop, index: F.coalesce(stop < F.get("starts", index + 1), F.lit(True)),
    )
    return bounds_df.select(
        *KEY_COLUMNS,
        F.arrays_zip(starts.alias("start"), stops.alias("stop")).alias("spans"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def rebuild_text(words: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.size(words))
        retained_slices = F.zip_with(
            starts, stops, lambda start, stop: F.slice(words, start + 1, stop - start)
        )
        return F.concat_ws("", F.flatten(retained_slices))

    return F.when(spans.isNull(), text).otherwise(
        bind(F.regexp_extract_all(text, F.lit(_PADDED_WORD_PATTERN), 0), rebuild_text)
    )


def _chunk_batch(batch: pa.RecordBatch, horizon: int) -> pa.RecordBatch:
    return _build_span_batch(
        batch, *RollingHash(Words.of(batch["text"])).chunks(horizon)
    )


def _windows(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return one row per window of ``length`` words that starts in ``ranges`` and fits within its document."""
    words = Words.of(batch["text"])
    range_rows = np.repeat(
        np.arange(batch.num_rows), pc.list_value_length(batch["ranges"]).to_numpy()
    )
    ranges = batch["ranges"].flatten()
    min_starts = words.offsets[range_rows] + np.maximum(
        ranges.field("first").to_numpy(), 0
    )
    max_starts = np.minimum(
        words.offsets[range_rows] + ranges.field("last").to_numpy(),
        words.offsets[range_rows + 1] - length,
    )
    is_valid = min_starts <= max_starts
    size = words.offsets[-1] + 1
    coverage = np.cumsum(
        np.bincount(min_starts[is_valid], minlength=size)
        - np.bincount(max_starts[is_valid] + 1, minlength=size)
    )
    positions = np.flatnonzero(coverage)
    row_indices = words.owners()[positions]
    starts = positions - words.offsets[row_indices]
    return _build_span_batch(
        batch,
        row_indices,
        starts,
        starts + length,
        RollingHash(words).digests(positions, length),
    )


def _build_span_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    digests: np.ndarray,
) -> pa.RecordBatch:
    spans = {
        "start": starts.astype(np.int32),
        "stop": stops.astype(np.int32),
        "digest": digests.view(np.int64),
    }
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in KEY_COLUMNS} | spans
    )
