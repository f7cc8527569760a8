"""Detect license notices anywhere in a document using only native column expressions.

Texts are split into sliding windows with 50% overlap, sized from the templates so that every notice
fits entirely within at least one window. MinHash LSH retrieves candidate templates for each window,
and candidates are verified by exact containment: the fraction of the template's shingles in the window.

Shingles that appear in no template are dropped before a window is hashed. They cannot contribute to
containment, and dropping them both raises the similarity of true matches and empties nearly all other windows.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.documents import KEY_COLUMNS, with_document_key
from runledger.llm.expressions import (
    explode_shingles,
    extract_normalized_words,
    shingle_hashes,
)
from runledger.llm.license_templates import CATEGORIES, standard_templates
from runledger.operators.joins import broadcast_if_small, join_null_safe
from runledger.sources.scratch import materialize

# Inserted words can make a notice longer than its template by this factor and it will still fit in one window.
_STRIDE_HEADROOM_FACTOR = 1.25


@dataclass(frozen=True)
class LicenseSearchConfig:
    """Configuration for :func:`scan_licenses`.

    Attributes:
        shingle_words: Number of words per shingle. A template with fewer words becomes one shorter shingle.
        min_containment: Minimum fraction of a template's shingles that a window must contain.
        rows_per_band: Number of MinHash values per LSH band.
        max_miss_chance: Worst-case LSH false negative probability. Determines the number of bands.
    """

    shingle_words: int = 3
    min_containment: float = 0.85
    rows_per_band: int = 1
    max_miss_chance: float = 1e-4

    @property
    def lowest_similarity(self) -> float:
        """Worst-case Jaccard similarity: a minimal match in a window otherwise full of other templates' shingles."""
        return self.min_containment / (
            4 * _STRIDE_HEADROOM_FACTOR + 1 - self.min_containment
        )

    @property
    def bands(self) -> int:
        """Number of bands needed to keep the worst-case false negative probability within ``max_miss_chance``."""
        return math.ceil(
            math.log(self.max_miss_chance)
            / math.log1p(-self.lowest_similarity**self.rows_per_band)
        )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    config: LicenseSearchConfig = LicenseSearchConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses``, most restrictive ``category`` and ``matches``.

    ``templates`` has ``license``, ``category`` and ``text`` columns and defaults to the standard templates.
    Matching ignores case, punctuation and whitespace. Each match reports a template's highest ``containment``
    and its word span from ``start`` to ``stop``, with ties broken by earliest position. When matches overlap,
    such as for two versions of the same license, only the highest-scoring ones are kept.

    Rows without a notice, including null and empty texts, get empty arrays and a null category.
    """
    keyed_docs = with_document_key(docs)
    raw_templates = (
        standard_templates(docs.sparkSession) if templates is None else templates
    )
    doc_matches = materialize(
        _collect_document_matches(
            _find_template_matches(
                keyed_docs,
                materialize(_prepare_templates(raw_templates, config)),
                config,
            )
        )
    )
    matches = F.coalesce("matches", F.array())
    ranked_categories = F.transform(
        matches["category"],
        lambda name: F.struct(
            F.array_position(F.lit(list(CATEGORIES)), name), name.alias("name")
        ),
    )
    return join_null_safe(
        keyed_docs.select(*KEY_COLUMNS),
        broadcast_if_small(doc_matches),
        KEY_COLUMNS,
        "left",
    ).select(
        "doc_id",
        F.sort_array(F.array_distinct(matches["license"])).alias("licenses"),
        F.array_max(ranked_categories)["name"].alias("category"),
        matches.alias("matches"),
    )


def band_keys(shingles: Column, config: LicenseSearchConfig) -> Column:
    """Compute the MinHash signature of ``shingles`` and return one hash per LSH band."""

    def hash_band(band: Column) -> Column:
        def compute_minhash(row: int) -> Column:
            return F.array_min(
                F.transform(
                    shingles, lambda shingle: F.xxhash64(shingle, band, F.lit(row))
                )
            )

        return F.xxhash64(*map(compute_minhash, range(config.rows_per_band)))

    return F.transform(F.sequence(F.lit(1), F.lit(config.bands)), hash_band)


def _prepare_templates(templates: DataFrame, config: LicenseSearchConfig) -> DataFrame:
    """Compute each template's distinct shingles (``wanted``) and window ``stride``.

    The stride is the template's shingle count plus headroom, rounded up to a power of two.
    """
    words, width = F.col("words"), F.col("width")
    tokenized = templates.select(
        "license", "category", extract_normalized_words("text").alias("words")
    )
    tokenized = tokenized.withColumn(
        "width", F.least(F.array_size(words), F.lit(config.shingle_words))
    )
    hashes_by_width = [
        F.when(width == n, shingle_hashes(words, n))
        for n in range(1, config.shingle_words + 1)
    ]
    hashed = tokenized.select(
        "license", "category", "width", F.coalesce(*hashes_by_width).alias("shingles")
    )
    valid_templates = hashed.filter(F.col("license").isNotNull()).distinct()
    return valid_templates.filter(F.array_size("shingles") > 0).select(
        F.xxhash64(*valid_templates.columns).alias("template"),
        "license",
        "category",
        "width",
        F.array_distinct("shingles").alias("wanted"),
        F.pow(2, F.ceil(F.log2(F.size("shingles") * _STRIDE_HEADROOM_FACTOR)))
        .cast("int")
        .alias("stride"),
    )


def _windows(
    docs: DataFrame, templates: DataFrame, config: LicenseSearchConfig
) -> DataFrame:
    """Collect each sliding window's template shingles as ``hits``, dropping windows with too few to match."""
    template_shingles = templates.select(
        F.explode("wanted").alias("shingle"),
        "width",
        "stride",
        F.size("wanted").alias("size"),
    )
    vocabulary = materialize(
        template_shingles.groupBy("shingle", "width", "stride").agg(
            F.min("size").alias("size")
        )
    )
    widths = {config.shingle_words, *templates.agg(F.collect_set("width")).first()[0]}
    tokenized = docs.select(
        *KEY_COLUMNS, extract_normalized_words("text").alias("words")
    )
    shingles = reduce(
        lambda acc, df: acc.union(df),
        [explode_shingles(tokenized, width) for width in sorted(widths)],
    )
    block = F.floor(F.col("position") / F.col("stride"))
    hits = shingles.join(broadcast_if_small(vocabulary), "shingle")
    windows = hits.withColumn("window", F.explode(F.array(block - 1, block)))
    windows = windows.groupBy(*KEY_COLUMNS, "width", "stride", "window")
    windows = windows.agg(
        F.collect_set(F.struct("position", "shingle")).alias("hits"),
        F.min("size").alias("size"),
    )
    has_enough_hits = F.size("hits") / F.col("size") >= config.min_containment
    return (
        windows.filter(has_enough_hits)
        .select(*KEY_COLUMNS, "stride", F.sort_array("hits").alias("hits"))
        .distinct()
    )


def _find_template_matches(
    docs: DataFrame, templates: DataFrame, config: LicenseSearchConfig
) -> DataFrame:
    """Return all verified (window, template) pairs. Each distinct shingle set is looked up only once."""
    shingle_set = F.sort_array(F.array_distinct("hits.shingle"))
    windows = materialize(
        _windows(docs, templates, config).withColumn("shingles", shingle_set)
    )
    distinct_sets = windows.select("stride", "shingles").distinct()

    lsh_index = templates.select(
        "template",
        "stride",
        F.explode(band_keys(F.col("wanted"), config)).alias("band"),
    )
    probes = distinct_sets.withColumn(
        "band", F.explode(band_keys(F.col("shingles"), config))
    )
    candidates = (
        probes.join(broadcast_if_small(lsh_index), ["stride", "band"])
        .drop("band")
        .distinct()
    )
    scored = candidates.join(broadcast_if_small(templates), ["template", "stride"])
    scored = scored.withColumn("shared", F.array_intersect("shingles", "wanted"))
    scored = scored.withColumn("containment", F.size("shared") / F.size("wanted"))
    verified = materialize(
        scored.filter(F.col("containment") >= config.min_containment).drop("wanted")
    )

    positions = F.filter(
        "hits", lambda hit: F.array_contains("shared", hit["shingle"])
    )["position"]
    return windows.join(broadcast_if_small(verified), ["stride", "shingles"]).select(
        *KEY_COLUMNS,
        "template",
        "license",
        "category",
        "containment",
        F.size("shared").alias("n_shingles"),
        F.array_min(positions).alias("start"),
        (F.array_max(positions) + F.col("width")).alias("stop"),
    )


def _collect_document_matches(matches: DataFrame) -> DataFrame:
    """Collect each document's best match per template, dropping any that overlap a higher-scoring match."""
    match = F.struct(
        "start", "stop", "license", "category", "containment", "n_shingles"
    )
    sort_key = F.struct("containment", -F.col("start"), -F.col("stop"))
    best_matches = matches.groupBy(*KEY_COLUMNS, "template").agg(
        F.max_by(match, sort_key).alias("match")
    )
    doc_matches = best_matches.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("match")).alias("matches")
    )

    def score_match(candidate: Column) -> Column:
        """Score a match. Single-shingle ties go to the longer span, so "LGPL v2.1" outranks "LGPL v2"."""
        length = F.when(
            candidate["n_shingles"] == 1, candidate["stop"] - candidate["start"]
        ).otherwise(0)
        return F.struct(
            (candidate["containment"] * candidate["n_shingles"]).alias("weight"),
            length.alias("length"),
        )

    def is_best_in_span(candidate: Column) -> Column:
        def is_better_overlapping_match(other: Column) -> Column:
            overlaps = (other["start"] < candidate["stop"]) & (
                candidate["start"] < other["stop"]
            )
            return overlaps & (score_match(other) > score_match(candidate))

        return ~F.exists("matches", is_better_overlapping_match)

    return doc_matches.withColumn("matches", F.filter("matches", is_best_in_span))
