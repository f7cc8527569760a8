"""Word-level content-defined chunking with a gear rolling hash.

The hash consumes one word at a time, as ``state = (state << 16) + gear(word)``, where ``gear(word)`` is
the word's 64-bit hash. A word is shifted out after four more words, so the state depends only on the last
four, and an insertion affects only nearby chunk boundaries.

A chunk ends wherever the state is the minimum of any window of ``horizon`` consecutive states. Unlike a
bit mask test, this bounds the chunk length, so every sufficiently long passage contains complete chunks.
"""

from typing import NamedTuple

import numpy as np

from runledger.llm.words import Words, mix64

GEAR_SHIFT = 16
# Number of preceding words that contribute to the hash state.
CONTEXT = 64 // GEAR_SHIFT - 1


class Chunks(NamedTuple):
    """Parallel arrays of each chunk's text index, start and exclusive stop word positions in that text, and digest."""

    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    digests: np.ndarray


class RollingHash:
    """Gear hash states for every word in a batch of texts, giving the digest of any span in constant time."""

    def __init__(self, words: Words) -> None:
        self._gears = words.hashes()
        self._owners = words.owners()
        self._positions = np.arange(len(self._gears)) - words.offsets[self._owners]
        states = self._gears.copy()
        for lag in range(1, CONTEXT + 1):
            states[lag:] += (self._gears[:-lag] << np.uint64(lag * GEAR_SHIFT)) * (
                self._positions[lag:] >= lag
            )
        self._states = mix64(states)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self._states)])

    def chunks(self, horizon: int) -> Chunks:
        """Return the chunks of 1 to ``horizon`` words between consecutive boundaries in each text.

        Each digest also covers the preceding ``CONTEXT`` words.
        """
        states = (self._states >> np.uint64(32)).astype(np.uint32)
        rolling_min = _rolling_extreme(np.minimum, states, horizon) * (
            self._positions >= horizon - 1
        )
        boundaries = np.flatnonzero(
            _rolling_extreme(np.maximum, rolling_min[::-1], horizon)[::-1] == states
        )
        in_same_text = self._owners[boundaries[:-1]] == self._owners[boundaries[1:]]
        previous_ends = boundaries[:-1][in_same_text]
        ends = boundaries[1:][in_same_text]
        digests = self._sums[ends + 1] - self._sums[previous_ends + 1]
        return Chunks(
            self._owners[ends],
            self._positions[previous_ends] + 1,
            self._positions[ends] + 1,
            digests,
        )

    def digests(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash spans of ``length`` words, excluding preceding context. ``starts`` are word indices across all texts."""
        return (
            self._sums[starts + length]
            - self._sums[starts + CONTEXT]
            + self._gears[starts]
        )


def _rolling_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum or maximum over a trailing window of ``width`` values, doubling the span on each pass."""
    result, span = values.copy(), 1
    while span < width:
        step = min(span, width - span)
        result[step:] = ufunc(result[step:], result[:-step])
        span += step
    return result
