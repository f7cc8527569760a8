"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with minima stored in a compact floating-point encoding.

The leading bits of a hash select a bucket. Each bucket's 16-bit register encodes its minimum hash as the
leading-zero count and the first bits after the leading one. A register of 0 marks an empty bucket.
"""

import numpy as np

from runledger.llm.words import mix64

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_TYPE = np.dtype("<u2")

# Limited to what a double can represent exactly.
_VALUE_BITS = 52
# The probability of underestimating by more than five standard errors is about 3e-7.
_MAX_STANDARD_ERRORS = 5


def _build_densification_order() -> tuple[np.ndarray, np.ndarray]:
    """Return the probe order for each bucket (column) and the rank of every bucket in that order.

    Each probe order is a fixed pseudorandom permutation that starts with the bucket itself.
    """
    sort_keys = mix64(
        np.arange(1, NUM_BUCKETS * NUM_BUCKETS + 1, dtype=np.uint64)
    ).reshape(NUM_BUCKETS, NUM_BUCKETS)
    np.fill_diagonal(sort_keys, 0)
    probe_order = np.argsort(sort_keys, axis=0)
    return probe_order, np.argsort(probe_order, axis=0).astype(np.uint8)


_LENDERS, _RANKS = _build_densification_order()


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for a set of 64-bit hashes, which must be sorted."""
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int16)
    is_bucket_min = np.ones(len(hashes), bool)
    is_bucket_min[1:] = buckets[1:] != buckets[:-1]
    values = (hashes[is_bucket_min] << np.uint64(BUCKET_BITS)) >> np.uint64(
        64 - _VALUE_BITS
    )
    fractions, exponents = np.frexp(np.maximum(values, 1).astype(float))
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(NUM_BUCKETS, REGISTER_TYPE)
    registers[buckets[is_bucket_min]] = (
        (_VALUE_BITS - exponents + 1) << MANTISSA_BITS
    ) | mantissas
    return registers


def band_keys(sketches: np.ndarray, band_registers: int) -> np.ndarray:
    """Compute a 64-bit key for each LSH band of ``sketches``, a matrix with one non-empty sketch per row.

    Densification (Shrivastava, 2017) fills each empty bucket from the first non-empty bucket in its probe
    order, so the register collision probability approximates the Jaccard similarity even for very small sets.
    """
    ranks = np.array([_RANKS[registers > 0].min(axis=0) for registers in sketches])
    source_buckets = _LENDERS[ranks, np.arange(NUM_BUCKETS)]
    densified = (
        (np.arange(NUM_BUCKETS) << 32)
        | (source_buckets << 16)
        | np.take_along_axis(sketches, source_buckets, axis=1)
    )
    n_bands = NUM_BUCKETS // band_registers
    hashed = mix64(densified[:, : n_bands * band_registers].astype(np.uint64))
    return (
        hashed.reshape(len(sketches), n_bands, band_registers)
        .sum(axis=2)
        .view(np.int64)
    )


def expected_collisions(
    size: int | np.ndarray, other_size: int | np.ndarray
) -> np.ndarray:
    """Return the expected number of random register collisions between disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed, and a register at x covers an interval of
    about x / (2 ln 2) divided by the number of mantissa values. The result integrates the product of the
    two densities and that interval width.
    """
    rate = size / NUM_BUCKETS
    other_rate = other_size / NUM_BUCKETS
    total_rate = rate + other_rate
    integral = (
        rate * other_rate * (1 - np.exp(-total_rate) * (1 + total_rate)) / total_rate**2
    )
    return NUM_BUCKETS * integral / (2 * np.log(2) * 2**MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between one sketch and each of ``other_sketches``.

    Returns the estimates, corrected for random collisions, and the number of non-empty buckets used for each.
    """
    n_matching = np.count_nonzero(
        (other_sketches == registers) & (registers > 0), axis=1
    )
    n_nonempty = np.count_nonzero(other_sketches | registers, axis=1)
    return (
        n_matching - expected_collisions(size, other_sizes)
    ) / n_nonempty, n_nonempty


def may_reach_threshold(
    estimates: np.ndarray, n_nonempty: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the estimates that could meet ``threshold``, allowing for estimation error."""
    return (
        estimates
        >= threshold
        - _MAX_STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_nonempty)
        - 1 / n_nonempty
    )
