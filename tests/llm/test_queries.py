"""Tests for the corpus queries on the sample tables, using pure Python references."""

import hashlib
import re
import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from runledger.llm import queries
from runledger.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.corpus import to_sorted_tuples, words_of
from tests.llm.test_near_duplicates import reference_duplicate_groups
from tests.llm.test_quality import COUNT_COLUMNS, reference_counts
from tests.llm.test_substrings import reference_deduplicate


def read_pairs(table, data_dir, key_col, value_col):
    return {
        row[key_col]: row[value_col]
        for row in pq.read_table(table.path_in(data_dir)).sort_by(key_col).to_pylist()
    }


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_pairs(DOCUMENTS, sample_dir, "doc_id", "text")


@pytest.fixture(scope="module")
def token_ids(texts, tokenizer):
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def test_bpe_round_trip(spark, sample_dir, texts, token_ids):
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in token_ids.items()
    ]
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_token_store_round_trip(spark, sample_dir, token_ids):
    sequences = [[*ids, 2] for ids in token_ids.values()]
    start_offsets = accumulate(map(len, sequences), initial=0)
    expected = zip(
        token_ids,
        start_offsets,
        map(len, sequences),
        (zlib.crc32(packed(ids)) for ids in sequences),
    )
    assert to_sorted_tuples(
        queries.token_store_round_trip(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_license_scan(spark, sample_dir, texts):
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "under cc by-nc 4.0",
        "GPL-3.0": "general public license, version 3",
        "MIT": "under the mit license",
    }
    expected = {
        doc_id: [name for name, phrase in phrases.items() if phrase in text.lower()]
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            queries.license_scan(spark, sample_dir)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )


def test_toxicity_scores_on_holdout_set(spark, sample_dir, texts):
    labels = read_pairs(LABELS, sample_dir, "doc_id", "toxic")
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in texts
    }
    clean_preds, toxic_preds = (
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert (
        sum(clean_preds) <= 0.02 * len(clean_preds)
        and sum(toxic_preds) >= 0.8 * len(toxic_preds) > 0
    )


def test_benchmark_contamination(spark, sample_dir, texts):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(item)
        for item in read_pairs(BENCHMARK, sample_dir, "item_id", "text").values()
    ]
    exact_match_ids = {
        doc_id
        for doc_id, text in zip(texts, map(normalize, texts.values()))
        if any(item in text for item in items)
    }
    rows = queries.benchmark_contamination(spark, sample_dir).collect()
    assert (
        exact_match_ids
        and exact_match_ids == {row.doc_id for row in rows if row.similarity == 1}
        and len(rows) == len(texts)
    )


def test_near_duplicate_groups(spark, sample_dir, texts):
    expected = reference_duplicate_groups(list(texts.items()))
    assert to_sorted_tuples(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_line_frequency_quality(spark, sample_dir, texts):
    result_df = queries.line_frequency_quality(spark, sample_dir)
    assert to_sorted_tuples(result_df.select(*COUNT_COLUMNS)) == to_sorted_tuples(
        reference_counts(*row) for row in texts.items()
    )
    assert result_df.filter("kept != (NOT base_failed AND NOT depleted)").isEmpty()


def test_jump_hash_shards(spark, sample_dir, texts):
    rows = queries.jump_hash_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == expected
    assert {row.shard for row in rows} == set(range(40)) and all(
        row.grown_shard in (row.shard, 40) for row in rows
    )


def test_substring_dedup(spark, sample_dir, texts):
    rows = queries.substring_dedup(spark, sample_dir).orderBy("doc_id").collect()
    assert [(words_of(row.text), row.n_removed_words) for row in rows] == list(
        reference_deduplicate(texts.values(), 50)
    )
