"""Tests for substring deduplication, using a brute-force reference that indexes every word window."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from runledger.llm.chunking import RollingHash
from runledger.llm.substrings import deduplicate_substrings, remove_repeated_passages
from runledger.llm.words import Words
from tests.llm.corpus import (
    documents,
    replace_random_words,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
    words_of,
)


def reference_deduplicate(texts, length):
    first_occurrences = {}
    for doc_index, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start in range(len(words) - length + 1):
            if first_occurrences.setdefault(
                tuple(words[start : start + length]), (doc_index, start)
            ) <= (doc_index, start - length):
                removed_positions.update(range(start, start + length))
        yield [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ], len(removed_positions)


def generate_overlapping_text(seed: int, length: int) -> str:
    """Generate a mix of unique text, overlapping source excerpts around the length threshold, and repeating patterns."""
    rng, parts = random.Random(seed), []
    for i in range(rng.randint(1, 5)):
        source = generate_text(f"source {rng.randrange(25)}", 4 * length).split()
        start = rng.randrange(2 * length)
        choices = [
            generate_text((seed, i), rng.randrange(length)),
            " ".join(source[start : start + length + rng.randint(-4, 4)]),
            " ".join(source[start : start + rng.randrange(2 * length)]),
            replace_random_words(" ".join(source), 4, seed),
            " ".join(source[: rng.randint(1, 7)] * rng.randrange(length)),
        ]
        parts.append(rng.choice(choices))
    return rng.choice([" ", "\n", " \t"]).join(parts)


@pytest.mark.parametrize("length", [8, 21, 50])
def test_deduplication_matches_brute_force_reference(spark, length):
    texts = [generate_overlapping_text(seed, length) for seed in range(400)]
    result = (
        deduplicate_substrings(documents(spark, enumerate(texts)), length)
        .orderBy("doc_id")
        .collect()
    )
    assert [(words_of(row.text), row.n_removed_words) for row in result] == list(
        reference_deduplicate(texts, length)
    )


def test_keeps_only_first_occurrence_within_document(spark):
    passage = generate_text("passage", 50)
    short_passage = generate_text("short", 49)
    texts = [
        f"{passage} between {passage} after {passage}",
        f"{short_passage} between {short_passage}",
        "again " * 500,
    ]
    result = (
        deduplicate_substrings(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    expected = [(f"{passage} between after ", 100), (texts[1], 0), ("again " * 50, 450)]
    assert [(row.text, row.n_removed_words) for row in result] == expected


def test_insertion_changes_only_adjacent_chunks():
    words = generate_text("text", 2000).split()
    texts = pa.array(
        [
            " ".join(words),
            " ".join(["new", *words[:1000], "words", "here", *words[1000:]]),
        ]
    )
    chunks = RollingHash(Words.of(texts)).chunks(horizon=16)
    digests_before, digests_after = (
        set(chunks.digests[chunks.owners == doc_index]) for doc_index in (0, 1)
    )
    assert len(digests_before) > 200 and len(digests_before - digests_after) <= 5
    assert set(np.unique(chunks.stops - chunks.starts)) == set(range(1, 17))


def test_edge_case_rows_are_unchanged(spark):
    result_df = deduplicate_substrings(documents(spark, edge_case_rows()))
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (*row, 0, []) for row in edge_case_rows()
    )


def test_removal_preserves_whitespace_and_schema(spark):
    passage = generate_text("passage", 50)
    spaced_passage = passage.replace(" ", "  ")
    rows = [
        (1, passage),
        (2, f" Before:\n\n{spaced_passage}\nafter\tit.\n"),
        (3, f"{passage}\n"),
        (4, None),
    ]
    docs_df = documents(spark, [*rows, rows[1]]).withColumn(
        "n_chars", F.lit(-1).cast("bigint")
    )
    result_df = remove_repeated_passages(docs_df, length="n_chars")
    trimmed_row = (2, " Before:\n\nafter\tit.\n", 20)
    assert result_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(result_df.select("doc_id", "text", "n_chars")) == [
        (1, passage, -1),
        trimmed_row,
        trimmed_row,
        (4, None, -1),
    ]


def test_accepts_empty_input_and_rejects_too_small_min_words(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        deduplicate_substrings(documents(spark, []), min_words=7)
