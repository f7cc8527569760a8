"""Tests for near-duplicate detection against an all-pairs reference, and for HyperMinHash sketch accuracy."""

import random
from itertools import combinations

import numpy as np
import pytest

from runledger.llm import hyperminhash, near_duplicates
from runledger.llm.batches import map_batches
from runledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from runledger.llm.shingle_sets import NearDuplicateConfig
from tests.llm.corpus import (
    documents,
    replace_random_words,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
    words_of,
)


def reference_duplicate_groups(rows):
    shingle_sets = []
    for _, text in rows:
        words = [word.encode().lower() for word in words_of(text)]
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged_group = groups[left] | groups[right]
            for i in merged_group:
                groups[i] = merged_group
    canonical_ids = [
        min((rows[i][0] for i in group), key=lambda doc_id: (doc_id is None, doc_id))
        for group in groups
    ]
    return [
        (doc_id, len(shingles), canonical_id, doc_id == canonical_id)
        for (doc_id, _), shingles, canonical_id in zip(
            rows, shingle_sets, canonical_ids
        )
    ]


def make_near_duplicate_rows():
    """Build rows with edited copies, chained overlaps, pairs around the threshold, short texts and a shared passage."""
    chain_words = generate_text("chain", 700).split()
    texts = [
        replace_random_words(generate_text("cloud", 120), 1 + i % 6, i)
        for i in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 12)]
    texts += [
        generate_text("edge", 104),
        generate_text("edge", 79),
        generate_text("over", 104),
        generate_text("over", 78),
    ]
    texts += [
        "a b",
        "A\n B",
        "b a",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "a b c d e f g",
        "a b c d e f g h",
    ]
    texts += [
        f"{generate_text(i, i % 25)} {generate_text('passage', 60)}" for i in range(100)
    ]
    texts += [generate_text("copied", 40)] * 60
    random.Random(7).shuffle(texts)
    return [*enumerate(texts), (None, generate_text("copied", 40)), *edge_case_rows()]


@pytest.mark.parametrize("block_shingles", [500_000, 12_000])
def test_groups_match_all_pairs_reference(spark, block_shingles):
    result_df = near_duplicate_groups(
        documents(spark, make_near_duplicate_rows()),
        NearDuplicateConfig(block_shingles=block_shingles),
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        reference_duplicate_groups(make_near_duplicate_rows())
    )


def test_shared_shingles_in_large_group_are_not_emitted_per_member(spark, monkeypatch):
    emitted_shingles = []

    def spy_map_batches(*args):
        mapped_df = map_batches(*args)
        if "shingle" in mapped_df.columns:
            emitted_shingles.extend(row.shingle for row in mapped_df.collect())
        return mapped_df

    monkeypatch.setattr(near_duplicates, "map_batches", spy_map_batches)
    rows = [
        (i, replace_random_words(generate_text("cloud", 200), 1 + i % 12, i))
        for i in range(120)
    ]
    result_df = near_duplicate_groups(
        documents(spark, rows), NearDuplicateConfig(block_shingles=50_000)
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        reference_duplicate_groups(rows)
    )
    assert 0 < len(emitted_shingles) < 1.5 * len(set(emitted_shingles))


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text("base", 200)
    docs_df = documents(
        spark,
        [
            *edge_case_rows(),
            (2, text),
            (1, replace_random_words(text, 1, 1)),
            (1, replace_random_words(text, 1, 2)),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and deduped_df.filter("doc_id = 1").count() == 1
    )
    assert to_sorted_tuples(deduped_df.filter("NOT doc_id <=> 1")) == to_sorted_tuples(
        documents(spark, set(edge_case_rows()))
    )


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def make_sketch_pair(rng, n_shared, n_exclusive):
    hashes = rng.integers(0, 2**64, n_shared + 2 * n_exclusive, np.uint64)
    return np.array(
        [
            hyperminhash.sketch(np.sort(subset))
            for subset in (hashes[: n_shared + n_exclusive], hashes[n_exclusive:])
        ]
    )


@pytest.mark.parametrize("own", [1, 5, 40, 1000])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_filter(own):
    rng, estimates = np.random.default_rng(own), []
    for _ in range(1000):
        pair = make_sketch_pair(rng, 6 * own, own)
        bands = hyperminhash.band_keys(pair, NearDuplicateConfig().band_registers)
        estimate, filled_registers = hyperminhash.estimate_jaccard(
            pair[0], 7 * own, pair[1:], np.array([7 * own])
        )
        assert (bands[0] == bands[1]).any() and hyperminhash.may_reach_threshold(
            estimate, filled_registers, 0.75
        ).all()
        estimates.append(estimate)
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.005)


@pytest.mark.parametrize("size", [300, 3000])
def test_disjoint_sets_collide_at_expected_rate(size):
    rng = np.random.default_rng(size)
    pairs = np.array([make_sketch_pair(rng, 0, size) for _ in range(6000)])
    collisions = np.count_nonzero((pairs[:, 0] == pairs[:, 1]) & (pairs[:, 0] > 0))
    assert collisions / len(pairs) == pytest.approx(
        hyperminhash.expected_collisions(size, size), rel=0.2
    )
