"""Tests for decontamination, using injected benchmark items and a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from runledger.llm.decontamination import (
    LeakSearchConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
    join_within_hamming_radius,
)
from tests.llm.corpus import (
    documents,
    replace_random_words,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def reference_similarity(left_words: list[str], right_words: list[str]) -> float:
    left, right = (
        Counter(zip(words, words[1:], words[2:])) for words in (left_words, right_words)
    )
    intersection_chars, union_chars = (
        sum(len("".join(shingle)) for shingle in counts.elements())
        for counts in (left & right, left | right)
    )
    return intersection_chars / union_chars


def test_leaks_match_brute_force_reference(spark, jvm_only):
    rng = random.Random(5)
    items = [generate_text(f"item {size}", size) for size in (6, 14, 30, 31, 59)] + [
        " ".join([generate_text("refrain", 4)] * 5)
    ]
    rows = []
    for i in range(90):
        leak = replace_random_words(rng.choice(items), i % 5, i).split()[i % 3 :]
        rows.append(
            (
                i,
                " ".join(
                    [generate_text(i, i % 4 * 9), *leak, generate_text(-i, i % 7 * 3)]
                ),
            )
        )

    expected = {}
    for item_id, item in enumerate(map(str.split, items)):
        for doc_id, text in rows:
            windows = [
                text.split()[start : start + len(item)]
                for start in range(len(text.split()))
            ]
            if (
                max_similarity := max(
                    (reference_similarity(window, item) for window in windows),
                    default=0,
                )
            ) >= 0.6:
                expected[doc_id, item_id] = max_similarity
    leaks = find_leaks(
        documents(spark, rows),
        spark.createDataFrame(list(enumerate(items)), BENCHMARK_SCHEMA),
    ).collect()
    assert {
        (leak.doc_id, leak.item_id): leak.similarity for leak in leaks
    } == pytest.approx(expected)
    assert sum(similarity < 0.9 for similarity in expected.values()) >= 15


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(radius=0, min_similarity=0.4)]
)
def test_finds_edited_and_truncated_items_beyond_hamming_radius(spark, search):
    # Corrupt each synthetic item: replace a word, truncate it, or replace its end with a repeated long word.
    items = [generate_text(f"item {i}", 15 + i % 20).split() for i in range(60)]
    rows, expected = [], {}
    for i, item in enumerate(items):
        prefix = " ".join(item[: len(item) * 4 // 5])
        leak = [
            replace_random_words(" ".join(item), 1, i),
            prefix,
            prefix + " fillerword" * 9,
        ][i % 3]
        words = f"{generate_text(i, 12)} {leak} {generate_text(-i - 1, 12)}".split()
        rows.append((i, " ".join(words)))
        scores = [
            reference_similarity(words[start : start + len(item)], item)
            for start in range(len(words))
        ]
        if max(scores) >= search.min_similarity:
            expected[i, i] = (max(scores), scores.index(max(scores)))
    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    leaks = find_leaks(documents(spark, rows), benchmark_df, search).collect()
    assert len(leaks) == len(expected) >= 40
    assert {
        (leak.doc_id, leak.item_id): (leak.similarity, leak.start) for leak in leaks
    } == expected


@pytest.mark.parametrize("radius", [0, 3, 11])
def test_hamming_join_matches_each_fingerprint_within_radius_once(spark, radius):
    rng = random.Random(6)
    target = -0x1234_5678_9ABC_DEF0
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), i % 15)) for i in range(900)
    ]
    probes = [
        (i, 1, ((target ^ mask) + 2**63) % 2**64 - 2**63)
        for i, mask in enumerate(flip_masks)
    ]
    targets_df = spark.createDataFrame(
        [(1, target), (2, target)], "size INT, fingerprint BIGINT"
    )
    matched_df = join_within_hamming_radius(
        spark.createDataFrame(probes, "number INT, size INT, fingerprint BIGINT"),
        targets_df,
        radius,
    )
    assert sorted(row.number for row in matched_df.collect()) == [
        i for i in range(900) if i % 15 <= radius
    ]


def test_detects_injected_items_and_preserves_edge_case_rows(spark):
    item = "Which of these rivers, if any, flows north? Name two."
    long_item = generate_text("long item", 5000)
    items = [(1, item), (1, item), (None, long_item), (3, None), (4, ""), (5, "least")]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA).withColumn(
        "words", F.lit("extra")
    )
    contaminated_rows = [
        (1, f"{generate_text(1, 40_000)} {item.upper().replace(' ', '!! ')}"),
        (2, " ".join(long_item.split()[1000:1400])),
        (9008, f"{item}\n{item}"),
        (None, item),
    ]
    docs_df = documents(spark, edge_case_rows() + contaminated_rows)
    expected = [(row[0], False, 0, 0.0) for row in edge_case_rows()] + [
        (row[0], True, 1, 1.0) for row in contaminated_rows
    ]
    assert to_sorted_tuples(
        contamination_report(docs_df, benchmark_df)
    ) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df)
    ) == to_sorted_tuples(documents(spark, edge_case_rows()))
    spans = {
        leak.doc_id: (leak.start, leak.stop)
        for leak in find_leaks(docs_df, benchmark_df).collect()
    }
    assert spans == {1: (40_000, 40_010), 2: (0, 125), 9008: (0, 10), None: (0, 10)}


def test_empty_corpus_or_benchmark(spark):
    assert (
        find_leaks(
            documents(spark, []),
            spark.createDataFrame([(1, generate_text(1, 20))], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, generate_text(1, 20))]),
            spark.createDataFrame([], BENCHMARK_SCHEMA),
        ).count()
        == 1
    )
