"""Tests for byte-pair encoding against the ``tokenizers`` library and a naive reference implementation."""

import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runledger.llm.bpe import PrefixEncoder, decode_documents, encode_documents
from tests.llm.corpus import documents, to_sorted_tuples, edge_case_rows

FRAGMENTS = [
    *"ab1 .'\n\té",
    " ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|end",
    *"\u00a0\u2003\u3000\x85\x1c語\u0558\U0001f600",
]


def reference_bpe_tokenize(text: str, merges: list[list[str]]) -> list[str]:
    tokens = list(text)
    while candidates := [
        (merges.index(tokens[i : i + 2]), i)
        for i in range(len(tokens))
        if tokens[i : i + 2] in merges
    ]:
        position = min(candidates)[1]
        tokens[position : position + 2] = [tokens[position] + tokens[position + 1]]
    return tokens


@settings(max_examples=300, deadline=None)
@given(st.randoms(use_true_random=False), st.text("ab", max_size=40))
def test_prefix_encoder_matches_reference_bpe(rng, text):
    tokens, merges = ["a", "b"], []
    for _ in range(25):
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in tokens and len(left + right) <= 6:
            tokens.append(left + right)
            merges.append([left, right])
    encoder = PrefixEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    assert [
        tokens[token_id] for token_id in encoder.encode(text)
    ] == reference_bpe_tokenize(text, merges)


@pytest.mark.parametrize("packed", [False, True])
def test_encoding_matches_library_and_round_trips(spark, tokenizer, packed):
    rng = random.Random(2)
    rows = edge_case_rows() + [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=doc_id % 60)))
        for doc_id in range(600)
    ]
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                struct.pack(f"<{len(ids)}I", *ids) if packed else ids,
                text or "",
            )
        )
    result = decode_documents(encode_documents(documents(spark, rows), packed=packed))
    assert to_sorted_tuples(result) == to_sorted_tuples(expected)


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer):
    rng = random.Random(3)
    token_ids = [*range(94, 260), 50256, 50257, 99_999]
    rows = [(doc_id, rng.choices(token_ids, k=doc_id % 9)) for doc_id in range(300)] + [
        (300, None)
    ]
    decoded = decode_documents(
        spark.createDataFrame(rows, "doc_id INT, ids ARRAY<INT>")
    ).select("doc_id", "text")
    assert dict(decoded.collect()) == {
        doc_id: tokenizer.decode(ids or [], skip_special_tokens=False)
        for doc_id, ids in rows
    }


def test_handles_empty_input(spark):
    assert decode_documents(encode_documents(documents(spark, []))).collect() == []


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(documents(spark, []), str(tokenizer_dir / "word_bpe_49k.json"))
