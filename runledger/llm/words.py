"""Whitespace tokenization of text batches into NumPy arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from runledger.llm.batches import to_binary_array, to_byte_buffers, lengths_to_offsets


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace and stored in text order.

    Attributes:
        distinct: The unique words, as bytes.
        numbers: Each word's index into ``distinct``.
        offsets: The starting word offset of each text, followed by the total word count.
    """

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts``. Null texts produce no words."""
        data, text_offsets = to_byte_buffers(texts)
        starts, stops = word_spans(data, text_offsets)
        encoded = pc.dictionary_encode(
            to_binary_array(data[~is_space(data)], lengths_to_offsets(stops - starts))
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        distinct_hashes = map(
            xxh3_64_intdigest, self.distinct.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(distinct_hashes, np.uint64, len(self.distinct))[self.numbers]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_spans(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    in_word = ~is_space(data)
    continues_word = np.concatenate([[False], in_word]) & np.concatenate(
        [in_word, [False]]
    )
    continues_word[text_offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to each 64-bit value, so every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
