"""Shared tokenization utilities: loading tokenizer files and caching word encodings."""

import os
import re
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from runledger.llm.batches import (
    to_binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    ranges,
)
from runledger.llm.words import is_space, mix64
from runledger.sources import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 * 1024 * 1024
ID_TYPE = np.dtype("<u4")

_POOL_IDS_PER_SLOT = 4
# A cache key is three 64-bit integers holding the segment's bytes, with its length in the last byte.
_KEY_BYTES = 23
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_TRAILING_PUNCTUATION = ".,!?;:"


class TokenIds(NamedTuple):
    """Concatenated token ids for a batch of texts, with per-text offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> "TokenIds":
        """Read a column in either format produced by :meth:`to_arrow`. Nulls become empty sequences."""
        if pa.types.is_list(column.type):
            lengths = pc.list_value_length(column).fill_null(0).to_numpy()
            return cls(
                column.flatten().fill_null(-1).to_numpy().astype(ID_TYPE),
                lengths_to_offsets(lengths),
            )
        data, offsets = to_byte_buffers(column)
        return cls(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)

    def to_arrow(self, packed: bool) -> pa.Array:
        """Convert to a column of integer arrays or, if ``packed``, a binary column of little-endian uint32 values."""
        if packed:
            return to_binary_array(self.values, self.offsets)
        return pa.ListArray.from_arrays(
            pa.array(self.offsets).cast(pa.int32()), self.values.view("<i4")
        )


def ids_type(packed: bool) -> str:
    """Return the Spark SQL type of the column produced by :meth:`TokenIds.to_arrow`."""
    return "BINARY" if packed else "ARRAY<INT>"


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a tokenizer's JSON file to the executors. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
    )
    if files.get_size_bytes(spark, path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return spark.sparkContext.broadcast(files.read_bytes(spark, path).decode())


def splits_at_words(tokenizer: Mapping[str, Any]) -> bool:
    """Return whether a tokenizer, given as parsed JSON, is byte-level and encodes each word independently."""
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    crosses_word_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(rf"[\s{_TRAILING_PUNCTUATION}]", token["content"])
        for token in tokenizer.get("added_tokens", [])
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or tokenizer.get("normalizer")
        or crosses_word_boundary
    )


class SegmentCache:
    """Encodes texts segment by segment, caching short segments in ``2 ** slot_bits`` slots of 48 bytes.

    A segment is a word with its leading whitespace, or the punctuation after a word. When :func:`splits_at_words`
    is true, a text's token ids are exactly the concatenated ids of its segments, nearly all of which are cache hits.
    The cache is direct-mapped: a segment hashes to one slot, which stores its bytes and a pointer into a pool of ids.
    """

    def __init__(
        self, encode_segments: Callable[[list[str]], TokenIds], slot_bits: int = 21
    ) -> None:
        self._encode_segments = encode_segments
        self._slot_bits = slot_bits
        self._forget(0)

    def encode(self, texts: pa.Array) -> TokenIds:
        """Encode ``texts`` to token ids. Null texts produce no tokens."""
        data, text_offsets = to_byte_buffers(texts)
        # Each byte produces at most three ids, even if it is replaced by U+FFFD.
        if self._pooled + 3 * len(data) > len(self._pool):
            self._forget(3 * len(data))
        boundaries = _segment_offsets(data, text_offsets)
        keys = _build_cache_keys(data, boundaries)
        slots = (
            mix64(keys[0] + mix64(keys[1] + 3 * keys[2]))
            >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        key_mismatch = (
            (entries[:, 0] != keys[0])
            | (entries[:, 1] != keys[1])
            | (entries[:, 2] != keys[2])
        )
        cache_misses = np.flatnonzero(key_mismatch | (np.diff(boundaries) > _KEY_BYTES))

        pool_refs = entries[:, 3].astype(np.int64)
        pool_refs[cache_misses] = self._add_to_pool(
            to_binary_array(data, boundaries).take(cache_misses)
        )
        self._slots[slots[cache_misses]] = np.stack(
            [*keys[:, cache_misses], pool_refs[cache_misses].view(np.uint64)], axis=1
        )
        token_counts = pool_refs & 0xFFFF_FFFF
        ids = self._pool.take(ranges(pool_refs >> 32, token_counts))
        return TokenIds(
            ids,
            lengths_to_offsets(token_counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _add_to_pool(self, segments: pa.Array) -> np.ndarray:
        """Encode the distinct ``segments``. Return each segment's pool offset and token count, packed as 32 bits each."""
        dict_encoded = pc.dictionary_encode(segments)
        unique_segments = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = self._encode_segments(
            [segment.decode(errors="replace") for segment in unique_segments]
        )
        pool_refs = (self._pooled + ids.offsets[:-1]) << 32 | np.diff(ids.offsets)
        self._pool[self._pooled :][: len(ids.values)] = ids.values
        self._pooled += len(ids.values)
        return pool_refs[dict_encoded.indices.to_numpy()]

    def _forget(self, extra_capacity: int) -> None:
        self._slots = np.zeros((1 << self._slot_bits, 4), np.uint64)
        self._pool, self._pooled = (
            np.empty(_POOL_IDS_PER_SLOT * len(self._slots) + extra_capacity, ID_TYPE),
            0,
        )


def _segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Split between texts, before whitespace that follows known non-whitespace, and before punctuation after an ASCII letter.

    In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    """
    is_boundary = np.append(is_space(data), True)
    is_boundary[1:] &= data > 0x20
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    lowercased = data[:-1] | 0x20
    is_punctuation = np.logical_or.reduce(
        [data[1:] == byte for byte in _TRAILING_PUNCTUATION.encode()]
    )
    is_boundary[1:-1] |= (
        is_punctuation & (lowercased >= ord("a")) & (lowercased <= ord("z"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _build_cache_keys(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Build each segment's three-part cache key. Segments too long to fit in a key share one sentinel length."""
    padded = np.append(data, np.zeros(_KEY_BYTES + 1, np.uint8))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    lengths = np.minimum(np.diff(boundaries), _KEY_BYTES + 1)
    keys = np.array(
        [
            uint64_view[boundaries[:-1] + offset]
            & _BYTE_MASKS.take(lengths - offset, mode="clip")
            for offset in (0, 8, 16)
        ]
    )
    keys[2] = keys[2] & _BYTE_MASKS[7] | lengths.view(np.uint64) << np.uint64(56)
    return keys
