"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and the matching decoder.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of its
own text (Berglund and van der Merwe, 2023). So of all the tokens that a prefix ends with, exactly one is
compatible with the last token of the preceding text. An Aho-Corasick automaton lists the candidates, the
compatible one is stored for each prefix, and backtracking from the end yields the ids. No merges are
applied, and the running time is linear regardless of word length.
"""

import json
import math
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from runledger.llm.batches import to_binary_array, to_byte_buffers, map_batches
from runledger.llm.documents import with_document_key
from runledger.llm.tokens import (
    ID_TYPE,
    SegmentCache,
    TokenIds,
    ids_type,
    broadcast_tokenizer,
    splits_at_words,
)

# A byte-level vocabulary maps these bytes to themselves, and all others to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + n): b for n, b in enumerate(_NON_PRINTABLE_BYTES)
}

_UNMERGED = -1
_PAIR_CACHE_SIZE = 1 << 16


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids``, matching the tokenizers library on the full text.

    Special tokens are not added, but are recognised when they appear in the text. The tokenizer's truncation
    and padding settings are ignored. The ids are an array or, if ``packed``, little-endian unsigned 32-bit
    integers as bytes. With ``decode``, they are also decoded in the same Python worker, as in
    :func:`decode_documents`. Null and empty texts produce no ids. No shuffle is required.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    _parse_tokenizer(tokenizer.value)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = _cached_encoder(tokenizer.value).encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(ids.offsets),
            "ids": ids.to_arrow(packed),
        }
        return pa.record_batch(
            columns | ({"text": _decode(ids, tokenizer.value)} if decode else {})
        )

    schema = f"doc_id BIGINT, n_tokens BIGINT, ids {ids_type(packed)}"
    return map_batches(
        with_document_key(docs).drop("variant"),
        encode_batch,
        f"{schema}, text STRING" if decode else schema,
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the ``doc_id``, ``n_tokens``, ``ids`` and decoded ``text`` of each row.

    Special tokens are kept and unknown ids are skipped. Null ids decode to an empty string, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    tokenizer = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)
    ids_df = encoded_df.select(encoded_df["doc_id"].cast("bigint"), "ids")

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = TokenIds.from_arrow(batch["ids"])
        batch_with_counts = batch.add_column(
            1, "n_tokens", pa.array(np.diff(ids.offsets))
        )
        return batch_with_counts.append_column("text", _decode(ids, tokenizer.value))

    id_type = ids_df.schema["ids"].dataType.simpleString()
    return map_batches(
        ids_df,
        decode_batch,
        f"doc_id BIGINT, n_tokens BIGINT, ids {id_type}, text STRING",
    )


class PrefixEncoder:
    """BPE encoder for pre-tokenized text written in the alphabet of ``vocabulary``."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]) -> None:
        self._merge_ranks: dict[tuple[int, int], int] = {}
        self._origins = {
            token: (_UNMERGED, token, token)
            for text, token in vocabulary.items()
            if len(text) == 1
        }
        for rank, (left_text, right_text) in enumerate(merges):
            left = vocabulary[left_text]
            right = vocabulary[right_text]
            merged = vocabulary[left_text + right_text]
            # A merge is unreachable if an earlier merge crosses the boundary between its two tokens.
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right)
            ):
                self._merge_ranks[left, right] = rank
                self._origins[merged] = rank, left, right

        self._automaton = Automaton()
        for text, token in vocabulary.items():
            if token in self._origins:
                self._automaton.add_word(text, (token, len(text)))
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, piece: str) -> list[int]:
        """Return the token ids of one pre-tokenized piece."""
        is_compatible = self._compatible
        last_tokens: list[tuple[int, int]] = []
        prefix_end = -1
        for end, match in self._automaton.iter(piece):
            if end > prefix_end:
                previous_end = end - match[1]
                if previous_end < 0 or is_compatible(
                    last_tokens[previous_end][0], match[0]
                ):
                    last_tokens.append(match)
                    prefix_end = end

        ids = []
        while prefix_end >= 0:
            token, length = last_tokens[prefix_end]
            ids.append(token)
            prefix_end -= length
        ids.reverse()
        return ids

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        Undoes their merges in reverse order. At each step, the pair at the boundary must not have a merge
        that takes priority over the one just undone. On equal ranks, the leftmost merge is applied first.
        """
        rank_limit = math.inf
        while self._merge_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank == right_rank == _UNMERGED:
                return True
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            else:
                right, rank_limit = right_head, right_rank + 1
        return False


def _parse_tokenizer(
    tokenizer_json: str,
) -> tuple[dict[str, int], list[list[str]], dict[str, int]]:
    """Validate a plain byte-level BPE tokenizer and return its vocabulary, merges and added tokens."""
    tokenizer = json.loads(tokenizer_json)
    model = tokenizer["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
    )
    if not (is_plain and splits_at_words(tokenizer)):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return (
        model["vocab"],
        merges,
        {token["content"]: token["id"] for token in tokenizer["added_tokens"]},
    )


@lru_cache(maxsize=1)
def _cached_encoder(tokenizer_json: str) -> SegmentCache:
    """Build a caching encoder. Pre-tokenization uses the tokenizers library so that the Unicode tables match."""
    vocabulary, merges, added_tokens = _parse_tokenizer(tokenizer_json)
    encode_piece = PrefixEncoder(vocabulary, merges).encode
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    longest_first = sorted(map(re.escape, added_tokens), key=len, reverse=True)
    split_on_added_tokens = re.compile(f"({'|'.join(longest_first) or '(?!)'})").split

    def encode_segments(segments: list[str]) -> TokenIds:
        ids, offsets = [], [0]
        for segment in segments:
            for part in split_on_added_tokens(segment):
                if part in added_tokens:
                    ids.append(added_tokens[part])
                else:
                    for piece, _ in pre_tokenize(part):
                        ids += encode_piece(piece)
            offsets.append(len(ids))
        return TokenIds(np.array(ids, ID_TYPE), np.array(offsets))

    # Use half the default cache size to leave memory for the automaton.
    return SegmentCache(encode_segments, slot_bits=20)


def _decode(ids: TokenIds, tokenizer_json: str) -> pa.Array:
    decode_table = _build_decode_table(tokenizer_json)
    data, token_offsets = to_byte_buffers(
        decode_table.take(np.minimum(ids.values, len(decode_table) - 1))
    )
    texts = to_binary_array(data, token_offsets[ids.offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


@lru_cache(maxsize=1)
def _build_decode_table(tokenizer_json: str) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    vocabulary, _, added_tokens = _parse_tokenizer(tokenizer_json)
    tokens = vocabulary | added_tokens
    decode_table = [b""] * (max(tokens.values()) + 2)
    for text, token in tokens.items():
        decode_table[token] = (
            bytes(map(_CHAR_TO_BYTE.get, text))
            if _CHAR_TO_BYTE.keys() >= set(text)
            else text.encode()
        )
    return pa.array(decode_table, pa.large_binary())
