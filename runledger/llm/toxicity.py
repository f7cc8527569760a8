"""A bag-of-subwords toxicity classifier (Joulin et al., 2016; Bojanowski et al., 2017).

Each text is represented as a bag of its words' character n-grams. Their embeddings are averaged and
scored by a linear softmax layer. Misspelled words keep most of their n-grams, so the model tolerates typos.

Subword hashing, counting and scoring run in Spark. By default, every subword associated with toxic texts
gets an embedding; all others count as zero vectors in the average. This keeps the model from overfitting
to topics and languages. Gradients are summed in NumPy, or in Spark if the bags are too large to collect.
"""

import io
import string
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.batches import (
    Batches,
    map_batches,
    map_partitions,
    lengths_to_offsets,
    ranges,
    segment_sums,
)
from runledger.llm.documents import KEY_SCHEMA, with_document_key, without
from runledger.llm.words import Words
from runledger.sources import files
from runledger.sources.scratch import materialize

THRESHOLD = 0.7
SHORTEST_SUBWORD, LONGEST_SUBWORD = 3, 6
BUCKET_BITS = 21
BUCKETS = 1 << BUCKET_BITS
# Smaller bags are zero-padded to this size so that one spurious n-gram cannot dominate a short text's score.
SMALLEST_BAG = 256

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_DOCUMENTS_PER_TASK = 2000
_MAX_COLLECTED_ENTRIES = 4_000_000
# An informative subword makes up about a thousandth of a bag, so embeddings are scaled by this factor in training.
_VECTOR_UNIT = 1000.0

_GradientFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for :func:`train`.

    Attributes:
        max_documents_per_class: Maximum number of training documents sampled from each class.
        max_subwords: If set, embed only this many of the most informative subwords to reduce model size.
        dimensions: Embedding size.
        epochs: Number of Adam passes over the full sample.
        learning_rate: Adam's step size.
        weight_decay: L2 penalty on the embeddings and the softmax weights.
    """

    max_documents_per_class: int = 8000
    max_subwords: int | None = None
    dimensions: int = 16
    epochs: int = 200
    learning_rate: float = 0.05
    weight_decay: float = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """Embedding ``vectors`` for the subword ``buckets``, plus softmax ``weights`` and ``bias`` for (clean, toxic)."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability. The linear layer commutes with averaging, so it is applied first."""
        margins = np.zeros(BUCKETS, np.float32)
        margins[self.buckets] = self.vectors @ _margin(self.weights)
        words = Words.of(texts)
        buckets, offsets = subwords(words.distinct)
        margin_sums = segment_sums(
            segment_sums(margins[buckets].astype(float), offsets)[words.numbers],
            words.offsets,
        )
        bag_sizes = segment_sums(np.diff(offsets)[words.numbers], words.offsets)
        return _toxic_probability(
            margin_sums / np.maximum(bag_sizes, SMALLEST_BAG) + _margin(self.bias)
        )


def train(
    docs: DataFrame, labels: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a bounded sample of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Labels with a null id or any other value are skipped. A document with several labels is toxic if
    any of them is 1, and texts are deduplicated. Both classes are weighted equally. If either class
    has no examples, the model scores every text 0.5.
    """
    examples = _sample_training_examples(docs, labels, settings.max_documents_per_class)
    buckets, strengths = _select_toxic_subwords(examples, settings.max_subwords)
    if not len(buckets):
        zero_params = (
            np.zeros((0, settings.dimensions)),
            np.zeros((settings.dimensions, 2)),
            np.zeros(2),
        )
        return ToxicityModel(buckets, *zero_params)
    schema = "draw BIGINT, toxic INT, subwords ARRAY<INT>, shares ARRAY<FLOAT>"
    bags = materialize(
        map_batches(examples, partial(_vectorize_batch, known=buckets), schema)
    )
    return ToxicityModel(
        buckets,
        *_fit(
            _make_gradient_fn(bags),
            _VECTOR_UNIT * strengths / strengths.max(),
            settings,
        ),
    )


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save ``model`` as a NumPy archive. Raises ``FileExistsError`` if ``path`` already exists."""
    archive = io.BytesIO()
    np.savez(archive, **asdict(model))
    files.create_file_atomically(spark, path, archive.getvalue())


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model that :func:`save_model` wrote to ``path``."""
    return ToxicityModel(**np.load(io.BytesIO(files.read_bytes(spark, path))))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id`` and toxicity ``score`` (0 to 1) of every row.

    The score depends only on the row's full text. Null and empty texts are scored from the bias alone.
    """
    return _compute_scores(docs, model).drop("variant")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return without(
        docs,
        materialize(_compute_scores(docs, model).filter(F.col("score") >= threshold)),
    )


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of n-gram hash buckets for ``words``, and each word's offset into it.

    Words are lowercased, stripped of surrounding punctuation, and padded with spaces as boundary markers.
    """
    stripped = pc.ascii_trim(words.view(pa.string()), string.punctuation).view(
        pa.binary()
    )
    text = (
        b" ".join([b"", *stripped.to_numpy(zero_copy_only=False)])
        .decode(errors="replace")
        .lower()
    )
    code_points = np.frombuffer(
        (text + " " * LONGEST_SUBWORD).encode("utf-32-le"), np.uint32
    )

    rolling_hash = np.zeros(len(text), np.uint32)
    within_word = np.ones(len(text), bool)
    buckets, valid_masks = [], []
    for length in range(1, LONGEST_SUBWORD + 1):
        last_chars = code_points[length - 1 :][: len(text)]
        rolling_hash = (
            (rolling_hash ^ (rolling_hash >> 15)) + last_chars
        ) * _GOLDEN_RATIO
        if length >= SHORTEST_SUBWORD:
            buckets.append(rolling_hash >> (32 - BUCKET_BITS))
            valid_masks.append(within_word)
        if length > 1:
            within_word = within_word & (last_chars != _SPACE)
    word_starts = np.append(
        np.flatnonzero(code_points[: len(text)] == _SPACE), len(text)
    )
    return (
        np.stack(buckets, axis=1)[np.stack(valid_masks, axis=1)],
        lengths_to_offsets(sum(valid_masks))[word_starts],
    )


def _compute_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("text").append_column(
            "score", pa.array(model.scores(batch["text"]))
        )

    return map_batches(
        with_document_key(docs), score_batch, f"{KEY_SCHEMA}, score DOUBLE"
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` distinct texts per class. The limit makes their ids safe to broadcast."""
    keyed_docs = with_document_key(docs)
    doc_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    matched = doc_labels.join(
        keyed_docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    clean, toxic = (
        matched.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    grouped_docs = keyed_docs.join(F.broadcast(clean.union(toxic)), "doc_id").groupBy(
        "doc_id", "toxic"
    )
    deduplicated = (
        grouped_docs.agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    num_partitions = 1 + 2 * max_per_class // _DOCUMENTS_PER_TASK
    return materialize(
        deduplicated.withColumn("draw", F.xxhash64("text")).repartition(num_partitions)
    )


def _select_toxic_subwords(
    examples: DataFrame, limit: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets associated with toxic texts, ranked by G-test statistic, and their association strengths."""
    counts = materialize(
        map_partitions(
            examples, _count_document_frequencies, "bucket INT, clean INT, toxic INT"
        )
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not (total_clean and total_toxic):
        return np.zeros(0, np.int32), np.zeros(0)
    toxic_share = total_toxic / (total_clean + total_toxic)
    clean_count = F.sum("clean")
    toxic_count = F.sum("toxic")

    def g_test_term(count: Column, expected_share: float) -> Column:
        return (
            2
            * count
            * F.log(
                F.greatest(count, F.lit(1))
                / ((clean_count + toxic_count) * expected_share)
            )
        )

    bucket_stats = counts.groupBy("bucket").agg(
        (
            g_test_term(toxic_count, toxic_share)
            + g_test_term(clean_count, 1 - toxic_share)
        ).alias("g"),
        F.log(
            (toxic_count / toxic_share + 2) / (clean_count / (1 - toxic_share) + 2)
        ).alias("log_ratio"),
    )
    candidates = bucket_stats.filter(F.col("log_ratio") > 1).toArrow()
    selected = candidates.sort_by([("g", "descending"), ("bucket", "ascending")]).slice(
        0, limit
    )
    return (
        selected["bucket"].to_numpy(),
        np.sqrt(selected["g"].to_numpy()) * selected["log_ratio"].to_numpy(),
    )


def _count_document_frequencies(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts in a partition that contain each bucket."""
    counts = np.zeros((2, BUCKETS), np.int32)
    seen = np.zeros(BUCKETS, bool)
    for batch in batches:
        for label, bag in zip(
            batch["toxic"].to_numpy(), _iter_subword_bags(batch["text"])
        ):
            # NumPy increments a repeated index only once, so each bucket counts once per text.
            counts[label, bag] += 1
            seen[bag] = True
    buckets = np.flatnonzero(seen).astype(np.int32)
    yield pa.record_batch(
        {"bucket": buckets, "clean": counts[0, buckets], "toxic": counts[1, buckets]}
    )


def _iter_subword_bags(texts: pa.Array) -> Iterator[np.ndarray]:
    words = Words.of(texts)
    buckets, offsets = subwords(words.distinct)
    for word_ids in np.split(words.numbers, words.offsets[1:-1]):
        yield buckets[
            ranges(offsets[word_ids], offsets[word_ids + 1] - offsets[word_ids])
        ]


def _vectorize_batch(batch: pa.RecordBatch, known: np.ndarray) -> pa.RecordBatch:
    """Encode each example as indices into the ``known`` subwords and their frequencies relative to the full bag."""
    bucket_to_index = np.full(BUCKETS, len(known), np.int32)
    bucket_to_index[known] = np.arange(len(known))
    indices, freqs = [], []
    for bag in _iter_subword_bags(batch["text"]):
        bag_indices = bucket_to_index[bag]
        unique_indices, counts = np.unique(
            bag_indices[bag_indices < len(known)], return_counts=True
        )
        indices.append(unique_indices)
        freqs.append(counts / max(len(bag), SMALLEST_BAG))
    columns = {
        "subwords": pa.array(indices, pa.list_(pa.int32())),
        "shares": pa.array(freqs, pa.list_(pa.float32())),
    }
    return pa.record_batch({"draw": batch["draw"], "toxic": batch["toxic"]} | columns)


def _make_gradient_fn(bags: DataFrame) -> _GradientFn:
    """Build the gradient function over all ``bags`` using :func:`_make_local_gradient_fn`.

    Small inputs are collected to the driver. Larger ones stay distributed, and each call runs a Spark job.
    """
    toxic_count = F.sum("toxic")
    *class_sizes, num_entries = bags.agg(
        F.count("*") - toxic_count, toxic_count, F.sum(F.size("subwords"))
    ).first()
    if num_entries <= _MAX_COLLECTED_ENTRIES:
        return _make_local_gradient_fn(bags.toArrow().sort_by("draw"), class_sizes)

    def compute_distributed_gradient(margins: np.ndarray) -> np.ndarray:
        def compute_partition_gradient(batches: Batches) -> Iterator[pa.RecordBatch]:
            gradient = sum(
                (
                    _make_local_gradient_fn(batch, class_sizes)(margins)
                    for batch in batches
                ),
                np.zeros(len(margins)),
            )
            yield pa.record_batch(
                {"place": np.flatnonzero(gradient), "slope": gradient[gradient != 0]}
            )

        partition_gradients = map_partitions(
            bags, compute_partition_gradient, "place BIGINT, slope DOUBLE"
        )
        sums = (
            partition_gradients.groupBy("place")
            .agg(F.sum("slope").alias("slope"))
            .toArrow()
        )
        return np.bincount(
            sums["place"].to_numpy(), sums["slope"].to_numpy(), len(margins)
        )

    return compute_distributed_gradient


def _make_local_gradient_fn(
    bags: pa.Table | pa.RecordBatch, class_sizes: list[int]
) -> _GradientFn:
    """Build the cross-entropy gradient function for ``bags``, with respect to the subword and bias margins."""
    labels = bags["toxic"].to_numpy()
    example_weights = 0.5 / np.array(class_sizes)[labels]
    row_indices = np.repeat(
        np.arange(len(labels)), pc.list_value_length(bags["subwords"]).to_numpy()
    )
    col_indices, freqs = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("subwords", "shares")
    )

    def compute_gradient(margins: np.ndarray) -> np.ndarray:
        logits = (
            np.bincount(row_indices, freqs * margins[col_indices], len(labels))
            + margins[-1]
        )
        errors = (_toxic_probability(logits) - labels) * example_weights
        return np.append(
            np.bincount(col_indices, freqs * errors[row_indices], len(margins) - 1),
            errors.sum(),
        )

    return compute_gradient


def _fit(
    gradient_fn: _GradientFn, scales: np.ndarray, settings: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise cross-entropy jointly over the embeddings, weights and bias using Adam.

    The L2 penalty applies to the embeddings before they are multiplied by ``scales``.
    """
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.01, (len(scales), settings.dimensions))
    weights = rng.normal(0, 0.1, (settings.dimensions, 2))
    bias = np.zeros(2)
    moments = [
        (np.zeros_like(param), np.zeros_like(param))
        for param in (vectors, weights, bias)
    ]
    class_signs = np.array([-1.0, 1.0])
    for epoch in range(1, settings.epochs + 1):
        margin_gradients = gradient_fn(
            np.append(scales * (vectors @ _margin(weights)), _margin(bias))
        )
        subword_gradients = scales * margin_gradients[:-1]
        gradients = (
            np.outer(subword_gradients, _margin(weights))
            + settings.weight_decay * vectors,
            np.outer(subword_gradients @ vectors, class_signs)
            + settings.weight_decay * weights,
            margin_gradients[-1] * class_signs,
        )
        for param, gradient, (mean, mean_sq) in zip(
            (vectors, weights, bias), gradients, moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            param -= (
                settings.learning_rate
                * mean
                / (1 - 0.9**epoch)
                / (np.sqrt(mean_sq / (1 - 0.99**epoch)) + 1e-9)
            )
    return vectors * scales[:, None], weights, bias


def _margin(per_class: np.ndarray) -> np.ndarray:
    return per_class[..., 1] - per_class[..., 0]


def _toxic_probability(margin: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax from the logit difference, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)
