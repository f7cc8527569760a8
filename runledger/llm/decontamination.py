"""Detect benchmark contamination in documents using only native column expressions.

Each document window, sized to match a benchmark item, gets a 64-bit SimHash (Charikar, 2002). Multi-index
hashing (Norouzi et al., 2012) finds every item whose fingerprint is within the Hamming radius: fingerprints
are split into blocks, and any such pair must be within a smaller radius in at least one block. Candidates
are then verified with the exact weighted Jaccard similarity of their shingles.

SimHash finds near duplicates, but no radius covers every edited or truncated copy. A second pass therefore
compares every window that shares enough shingles with an item to equal its best SimHash match or, if there is
none, to reach the minimum similarity. The result is the same as comparing every window with every item.

Windows that share too few shingles with the benchmark to reach the minimum similarity are pruned before
fingerprinting. This eliminates nearly all windows in a corpus without losing any matches.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.documents import KEY_COLUMNS, attach, with_document_key, without
from runledger.llm.expressions import (
    bind,
    explode_shingles,
    indices,
    extract_normalized_words,
    shingle_hashes,
)
from runledger.operators.joins import broadcast_if_small, join_null_safe
from runledger.sources.scratch import materialize, stores_result

NUM_BLOCKS = 4
BLOCK_BITS = 16

# Selects the lowest bit of each 16-bit lane, so one 64-bit sum can count votes for four bit positions at once.
_LANE_MASK = 0x0001_0001_0001_0001
_LANE_BITS = 16
_CARRY_BIT = 14
_MAX_WORD_WEIGHT = 16


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for :func:`find_leaks`.

    Attributes:
        radius: Maximum Hamming distance between the fingerprints of an item and a near duplicate. Affects only speed.
        shingle_words: Number of words per shingle. Items with fewer words never match.
        min_similarity: Minimum weighted Jaccard similarity. A shingle's weight is its letter count times its frequency.
        max_window_words: Maximum window size. Longer items are split evenly into pieces that are matched separately.
    """

    radius: int = 11
    shingle_words: int = 3
    min_similarity: float = 0.6
    max_window_words: int = 128

    def __post_init__(self) -> None:
        if (
            not 2 * self.shingle_words
            <= self.max_window_words
            < 2**_CARRY_BIT // _MAX_WORD_WEIGHT
        ):
            raise ValueError(
                f"Windows cannot be limited to {self.max_window_words} words"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each matching ``doc_id`` and ``item_id``, with the best ``similarity`` and word range ``start`` to ``stop``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case, punctuation and whitespace,
    and verbatim copies are always found. Ties go to the earliest window, and duplicate rows in either table
    count once. Null and empty texts on either side never match.
    """
    return _find_leak_matches(docs, benchmark, search).drop("variant")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched ``n_items`` and best ``similarity`` (0 if none)."""
    aggregations = [
        F.count("*").alias("n_items"),
        F.max("similarity").alias("similarity"),
    ]
    match_stats = (
        _find_leak_matches(docs, benchmark, search)
        .groupBy(*KEY_COLUMNS)
        .agg(*aggregations)
    )
    return join_null_safe(
        with_document_key(docs).select(*KEY_COLUMNS),
        broadcast_if_small(match_stats),
        KEY_COLUMNS,
        "left",
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("similarity").alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows matched by :func:`find_leaks`, preserving all columns."""
    return without(docs, _find_leak_matches(docs, benchmark, search))


def simhash(words_df: DataFrame, *keys: str) -> DataFrame:
    """Compute a SimHash ``fingerprint`` per group of ``keys``: the bitwise weighted majority of its ``word`` hashes.

    Each word is weighted by its length, capped at 16. A group may contain at most 1023 words.
    """
    weight = F.least(F.length("word"), F.lit(_MAX_WORD_WEIGHT)).alias("weight")
    weighted_hashes = words_df.select(*keys, F.xxhash64("word").alias("hash"), weight)
    # Bias each lane so that its carry bit is set only when it gets more than half of the total weight.
    lane_bias = (2**_CARRY_BIT - 1 - F.shiftright(F.sum("weight"), 1)) * _LANE_MASK

    def compute_majority_bits(shift: int) -> Column:
        lane_sums = lane_bias + F.sum(
            F.shiftrightunsigned("hash", shift).bitwiseAND(_LANE_MASK) * F.col("weight")
        )
        return F.shiftleft(
            F.shiftright(lane_sums, _CARRY_BIT).bitwiseAND(_LANE_MASK), shift
        )

    fingerprint = reduce(
        lambda acc, bits: acc.bitwiseOR(bits),
        map(compute_majority_bits, range(_LANE_BITS)),
    )
    return weighted_hashes.groupBy(*keys).agg(fingerprint.alias("fingerprint"))


def weighted_similarity(
    words: Column, other_words: Column, shingle_words: int
) -> Column:
    """Compute the weighted Jaccard similarity of two texts' shingles: sum of minimum weights over sum of maximums."""

    def sum_weights(shingles: Column) -> Column:
        return _array_sum(
            F.transform(shingles, lambda shingle: F.instr(shingle, "#") - shingle_words)
        )

    def compute_jaccard(pair: Column) -> Column:
        intersection = F.array_intersect(pair[0], pair[1])
        union = F.array_union(pair[0], pair[1])
        return F.zeroifnull(F.try_divide(sum_weights(intersection), sum_weights(union)))

    return bind(
        F.array(
            _numbered_shingles(words, shingle_words),
            _numbered_shingles(other_words, shingle_words),
        ),
        compute_jaccard,
    )


def join_within_hamming_radius(
    probes: DataFrame, targets: DataFrame, radius: int
) -> DataFrame:
    """Join ``probes`` to ``targets`` of the same ``size`` whose ``fingerprint`` differs by at most ``radius`` bits.

    At least one block of such a pair differs by at most ``radius // NUM_BLOCKS`` bits, so each target block is
    indexed under every value within that distance. Pairs are deduplicated by keeping the first matching block.
    """
    block_radius = radius // NUM_BLOCKS
    flip_masks = F.lit(
        [mask for mask in range(2**BLOCK_BITS) if mask.bit_count() <= block_radius]
    )
    index = targets.withColumnRenamed("fingerprint", "target").withColumn(
        "flip", F.explode(flip_masks)
    )
    index = index.select(
        "*", F.posexplode(_split_fingerprint(F.col("target"))).alias("block", "value")
    )
    index = index.withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop(
        "flip"
    )

    probe_blocks = probes.select(
        "*",
        F.posexplode(_split_fingerprint(F.col("fingerprint"))).alias("block", "value"),
    )
    pairs = probe_blocks.join(broadcast_if_small(index), ["size", "block", "value"])
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("target"))
    matching_blocks = [
        F.when(F.bit_count(_split_fingerprint(diff_bits)[block]) <= block_radius, block)
        for block in range(NUM_BLOCKS)
    ]
    matches = pairs.filter(
        (F.bit_count(diff_bits) <= radius)
        & (F.col("block") == F.coalesce(*matching_blocks))
    )
    return matches.drop("block", "value", "target")


@stores_result
def _find_leak_matches(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    pieces = materialize(_split_benchmark_items(benchmark, search))
    candidate_docs = materialize(
        _find_candidate_documents(with_document_key(docs), pieces, search)
    )
    simhash_matches = materialize(
        _select_best_windows(
            _find_simhash_windows(candidate_docs, pieces, search),
            candidate_docs,
            pieces,
            search,
        )
    )
    return _select_best_windows(
        _find_candidate_windows(candidate_docs, pieces, simhash_matches, search),
        candidate_docs,
        pieces,
        search,
    )


def _find_simhash_windows(
    candidate_docs: DataFrame, pieces: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Return the windows whose fingerprint is within the Hamming radius of a benchmark ``piece``."""
    window_words = candidate_docs.select(
        *KEY_COLUMNS, "words", F.inline("windows")
    ).withColumn("word", F.explode(_window_words()))
    targets = materialize(
        simhash(pieces.withColumn("word", F.explode("words")), "piece", "size")
    )
    return join_within_hamming_radius(
        simhash(window_words, *KEY_COLUMNS, "start", "size"), targets, search.radius
    )


def _find_candidate_windows(
    candidate_docs: DataFrame,
    pieces: DataFrame,
    simhash_matches: DataFrame,
    search: LeakSearchConfig,
) -> DataFrame:
    """Return the windows that share enough shingles with a ``piece`` to match it and equal any SimHash match of its item."""
    width = search.shingle_words
    piece_shingles = F.array_distinct(shingle_hashes(F.col("words"), width))
    index = materialize(
        pieces.select("piece", F.explode(piece_shingles).alias("shingle"))
    )
    hits = explode_shingles(candidate_docs.select(*KEY_COLUMNS, "words"), width).join(
        broadcast_if_small(index), "shingle"
    )
    hits = hits.groupBy(*KEY_COLUMNS, "piece").agg(
        F.sort_array(F.collect_set("position")).alias("positions")
    )
    hits = hits.join(broadcast_if_small(pieces), "piece")
    hits = join_null_safe(
        hits,
        simhash_matches.select(*KEY_COLUMNS, "item_id", "similarity"),
        [*KEY_COLUMNS, "item_id"],
        "left",
    )
    min_shingles = _min_required_shingles(
        F.col("words"), F.coalesce("similarity", F.lit(search.min_similarity)), width
    )
    return hits.select(
        *KEY_COLUMNS,
        "size",
        "piece",
        F.explode(_window_starts(min_shingles, width)).alias("start"),
    )


def _select_best_windows(
    windows: DataFrame,
    candidate_docs: DataFrame,
    pieces: DataFrame,
    search: LeakSearchConfig,
) -> DataFrame:
    """Return the most similar window for each document and item, if it meets the minimum similarity."""
    windows_by_doc = windows.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "size", "piece")).alias("listed")
    )
    candidates = join_null_safe(
        candidate_docs, windows_by_doc, KEY_COLUMNS, "inner"
    ).select(*KEY_COLUMNS, "words", F.inline("listed"))
    candidates = candidates.select(
        *KEY_COLUMNS, "start", "piece", _window_words().alias("window")
    )
    pairs = candidates.join(broadcast_if_small(pieces.drop("size")), "piece")

    similarity = weighted_similarity(
        F.col("window"), F.col("words"), search.shingle_words
    ).alias("similarity")
    stop = (F.col("start") + F.size("window")).alias("stop")
    best_window = F.max(F.struct(similarity, -F.col("start"), "start", stop)).alias(
        "best"
    )
    best_matches = (
        pairs.groupBy(*KEY_COLUMNS, "item_id")
        .agg(best_window)
        .filter(F.col("best.similarity") >= search.min_similarity)
    )
    return best_matches.select(
        *KEY_COLUMNS, "item_id", "best.similarity", "best.start", "best.stop"
    )


def _split_benchmark_items(benchmark: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Split items into pieces, returning the ``words`` and ``size`` of each ``piece``. Most items fit in one piece."""

    def split_evenly(words: Column) -> Column:
        num_pieces = F.ceil(F.array_size(words) / search.max_window_words)

        def get_offset(piece_index: Column) -> Column:
            return F.floor(
                piece_index.cast("bigint") * F.size(words) / num_pieces
            ).cast("int")

        return F.transform(
            indices(num_pieces),
            lambda i: F.slice(
                words, get_offset(i) + 1, get_offset(i + 1) - get_offset(i)
            ),
        )

    pieces = benchmark.select(
        "item_id",
        F.explode(bind(extract_normalized_words("text"), split_evenly)).alias("words"),
    ).distinct()
    piece_columns = {"piece": F.xxhash64("item_id", "words"), "size": F.size("words")}
    return pieces.withColumns(piece_columns).filter(
        F.col("size") >= search.shingle_words
    )


def _find_candidate_documents(
    keyed_docs: DataFrame, pieces: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Return the ``words`` of documents with ``windows`` that share enough shingles with items of the same size."""
    width = search.shingle_words
    shingles = explode_shingles(
        keyed_docs.select(
            *KEY_COLUMNS, extract_normalized_words("text").alias("words")
        ),
        width,
    )
    hits = shingles.join(
        broadcast_if_small(materialize(_build_shingle_index(pieces, search))), "shingle"
    ).groupBy(*KEY_COLUMNS, "size")
    hits = hits.agg(
        F.sort_array(F.collect_set("position")).alias("positions"),
        F.min("needed").alias("needed"),
    )
    starts = hits.withColumn("start", F.explode(_window_starts(F.col("needed"), width)))
    windows_by_doc = materialize(
        starts.groupBy(*KEY_COLUMNS).agg(
            F.collect_list(F.struct("start", "size")).alias("windows")
        )
    )
    candidate_docs = attach(
        keyed_docs, broadcast_if_small(windows_by_doc), "suspect", "inner"
    ).dropDuplicates(KEY_COLUMNS)
    return candidate_docs.select(
        *KEY_COLUMNS, extract_normalized_words("text").alias("words"), "suspect.windows"
    )


def _build_shingle_index(pieces: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Map each shingle and piece ``size`` to a lower bound on the number of shingles ``needed`` for a match."""
    width = search.shingle_words
    min_shingles = _min_required_shingles(
        F.col("words"), F.lit(search.min_similarity), width
    )
    pieces_with_bounds = pieces.select("size", "words", min_shingles.alias("needed"))
    shingles = pieces_with_bounds.withColumn(
        "shingle", F.explode(shingle_hashes(F.col("words"), width))
    )
    return shingles.groupBy("shingle", "size").agg(F.min("needed").alias("needed"))


def _min_required_shingles(words: Column, similarity: Column, width: int) -> Column:
    """Return the minimum number of shingles a window must share with ``words`` to reach ``similarity``.

    Shingles are counted in descending order of weight. The result is at least 1.
    """
    weights = F.transform(
        _shingle_texts(words, width), lambda shingle: F.length(shingle) - (width - 1)
    )

    def count_required(sorted_weights: Column) -> Column:
        def accumulate(acc: Column, weight: Column) -> Column:
            updated = acc.withField("count", acc["count"] + 1).withField(
                "weight", acc["weight"] + weight
            )
            return F.when(acc["weight"] / acc["total"] < similarity, updated).otherwise(
                acc
            )

        initial = F.struct(
            F.lit(0).alias("count"),
            F.lit(0).alias("weight"),
            _array_sum(sorted_weights).alias("total"),
        )
        return F.aggregate(sorted_weights, initial, accumulate)["count"]

    return F.greatest(bind(F.sort_array(weights, asc=False), count_required), F.lit(1))


def _window_starts(min_shingles: Column, width: int) -> Column:
    """Return the starts of the ``size``-word windows that contain at least ``min_shingles`` of the sorted hit ``positions``."""
    positions = F.col("positions")

    def find_starts(min_hits: Column) -> Column:
        def find_starts_for_hit(position: Column, index: Column) -> Column:
            """Return the starts of the windows that have this as their first hit and contain at least ``min_hits``."""
            last_required_hit = F.get(positions, index + min_hits - 1)
            earliest = F.greatest(
                last_required_hit + width - F.col("size"),
                F.get(positions, index - 1) + 1,
                F.lit(0),
            )
            return F.when(
                last_required_hit.isNotNull() & (earliest <= position),
                F.sequence(earliest, position),
            )

        return F.flatten(F.array_compact(F.transform(positions, find_starts_for_hit)))

    return bind(min_shingles, find_starts)


def _window_words() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("size"))


def _shingle_texts(words: Column, width: int) -> Column:
    starts = indices(F.size(words) - (width - 1))
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start + 1, width))
    )


def _numbered_shingles(words: Column, width: int) -> Column:
    """Return shingles suffixed with their occurrence number (``a b c#0``), so set operations treat them as a multiset."""

    def number_occurrences(shingles: Column) -> Column:
        def add_suffix(shingle: Column, index: Column) -> Column:
            return F.concat_ws(
                "#",
                shingle,
                (index + 1 - F.array_position(shingles, shingle)).cast("string"),
            )

        return F.transform(shingles, add_suffix)

    return bind(F.sort_array(_shingle_texts(words, width)), number_occurrences)


def _split_fingerprint(fingerprint: Column) -> Column:
    shifted = [
        F.shiftrightunsigned(fingerprint, block * BLOCK_BITS)
        for block in range(NUM_BLOCKS)
    ]
    return F.array(
        *[bits.bitwiseAND(2**BLOCK_BITS - 1).cast("int") for bits in shifted]
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
