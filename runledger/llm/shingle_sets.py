"""Build word shingle sets and find similarity edges within a bounded batch of documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runledger.llm import hyperminhash
from runledger.llm.batches import to_byte_buffers, lengths_to_offsets, segment_sums
from runledger.llm.words import Words, mix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity between two shingle sets, as a percentage.
        band_registers: Number of registers per LSH band. Five gives 51 bands, which miss a pair at 75% similarity
            with a probability of a few in a million. A lower ``min_percent`` needs narrower bands.
        block_shingles: Approximate number of shingles per block. A task compares two blocks at a time.
    """

    shingle_words: int = 5
    min_percent: int = 75
    band_registers: int = 5
    block_shingles: int = 500_000


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    rolling_hashes = word_hashes.copy()
    for step in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes[:-step] += word_hashes[step:]
    shingles = mix64(rolling_hashes)

    shingle_sets = []
    for start, stop in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if stop - start >= width:
            doc_shingles = np.sort(shingles[start : stop - width + 1])
            shingle_sets.append(
                doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
            )
        else:
            positional_hashes = mix64(
                word_hashes[start:stop] + np.arange(stop - start, dtype=np.uint64)
            )
            shingle_sets.append(positional_hashes.sum(keepdims=True)[: stop - start])
    return shingle_sets


def to_register_matrix(column: pa.Array) -> np.ndarray:
    """Convert serialized sketches to a matrix with one row per sketch."""
    return (
        to_byte_buffers(column)[0]
        .view(hyperminhash.REGISTER_TYPE)
        .reshape(-1, hyperminhash.NUM_BUCKETS)
    )


def find_spanning_edges(
    tile: pa.RecordBatch, settings: NearDuplicateConfig
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of verified edges (a spanning forest) connecting the similar nodes in a tile.

    Nodes in the same ``component`` are already connected, so each edge is a pair of component ids. Any other
    pair must share an LSH band, pass the estimated Jaccard filter, and then meet the exact Jaccard threshold.
    """
    original_ids = tile["component"].to_pylist()
    sizes = tile["n_shingles"].to_numpy()
    components = tile["component"].to_numpy().copy()
    sketches = to_register_matrix(tile["registers"])
    bands = hyperminhash.band_keys(sketches, settings.band_registers)
    shingle_sets = []
    for node in range(tile.num_rows - 1):
        candidates = node + np.flatnonzero(components[node:] != components[node])
        if not len(candidates):
            return
        candidates = candidates[(bands[candidates] == bands[node]).any(axis=1)]
        estimates = hyperminhash.estimate_jaccard(
            sketches[node], sizes[node], sketches[candidates], sizes[candidates]
        )
        candidates = candidates[
            hyperminhash.may_reach_threshold(*estimates, settings.min_percent / 100)
        ]
        if not len(candidates):
            continue
        shingle_sets = shingle_sets or compute_shingle_sets(
            tile["text"], settings.shingle_words
        )
        overlap = _intersection_sizes(
            shingle_sets[node], [shingle_sets[candidate] for candidate in candidates]
        )
        for neighbor in candidates[
            100 * overlap
            >= settings.min_percent * (sizes[node] + sizes[candidates] - overlap)
        ]:
            if components[neighbor] != components[node]:
                components[components == components[neighbor]] = components[node]
                yield original_ids[neighbor], original_ids[node]


def _intersection_sizes(
    query_set: np.ndarray, candidate_sets: list[np.ndarray]
) -> np.ndarray:
    shingles = np.concatenate(candidate_sets)
    is_match = (
        query_set.take(np.searchsorted(query_set, shingles), mode="clip") == shingles
    )
    return segment_sums(
        is_match.astype(np.int64),
        lengths_to_offsets(np.array([len(candidate) for candidate in candidate_sets])),
    )
