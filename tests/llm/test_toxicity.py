"""Tests for the toxicity classifier, evaluated on texts not seen during training."""

import numpy as np
import pyarrow as pa
import pytest

from runledger.llm import toxicity
from tests.llm.corpus import documents, to_sorted_tuples, edge_case_rows, generate_text

# Synthetic insults, plus misspellings that never appear in the training data.
INSULTS = ["grumblewort", "snivelcrank", "blatherskunk"]
MISSPELLINGS = ["GRUMBLEWORRT!", "snivvelcrank", "blatherskunc"]


def make_text(seed: int, insults: list[str] | None) -> str:
    return f"{generate_text(seed, 25)} {insults[seed % 3] if insults else ''} {generate_text(-seed - 1, 25)}"


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def training_set(spark):
    rows = [(i, make_text(i, INSULTS if i % 5 == 0 else None)) for i in range(400)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (9001, 0),
        (9002, 0),
        (9007, 0),
        (9008, 0),
        (0, 1),
        (123_456, 1),
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + edge_case_labels
    return documents(spark, rows + edge_case_rows()), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(training_set):
    return toxicity.train(*training_set)


@pytest.mark.parametrize(
    "insults, is_toxic", [(None, False), (INSULTS, True), (MISSPELLINGS, True)]
)
def test_classifies_unseen_texts(model, insults, is_toxic):
    scores = model.scores(
        pa.array([make_text(seed, insults) for seed in range(1000, 1200)])
    )
    assert np.mean((scores >= toxicity.THRESHOLD) == is_toxic) >= 0.97


def test_score_is_softmax_of_projected_mean_embedding(model):
    text = make_text(3, INSULTS)
    buckets, _ = toxicity.subwords(pa.array(text.split()).cast(pa.binary()))
    assert len(buckets) == sum(
        max(len(word) + 3 - ngram_size, 0)
        for word in text.split()
        for ngram_size in (3, 4, 5, 6)
    )
    embeddings = dict(zip(model.buckets, model.vectors))
    mean_embedding = sum(embeddings.get(bucket, 0) for bucket in buckets) / len(buckets)
    exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
    assert model.scores(pa.array(["another text", text]))[1] == pytest.approx(
        exp_logits[1] / exp_logits.sum()
    )


def test_scores_edge_case_rows_and_drops_only_toxic_documents(spark, model):
    toxic_suffix_doc = (
        1,
        generate_text("clean start", 3000) + " grumblewort snivelcrank" * 60,
    )
    docs_df = documents(
        spark,
        [
            *edge_case_rows(),
            toxic_suffix_doc,
            (9008, make_text(1, INSULTS)),
            (None, make_text(2, INSULTS)),
        ],
    )
    scores = toxicity.score_documents(docs_df, model).collect()
    assert len(scores) == docs_df.count() and all(0 <= row.score <= 1 for row in scores)
    assert to_sorted_tuples(toxicity.drop_toxic(docs_df, model)) == to_sorted_tuples(
        documents(spark, edge_case_rows())
    )


def test_training_is_deterministic(training_set, model):
    docs_df, labels_df = training_set
    assert np.array_equal(
        toxicity.train(docs_df.repartition(5), labels_df).vectors, model.vectors
    )


def test_save_model_preserves_scores_and_refuses_to_overwrite(spark, model, tmp_path):
    path = str(tmp_path / "model.npz")
    texts = pa.array([make_text(1, INSULTS), make_text(2, None), "", None])
    toxicity.save_model(spark, model, path)
    assert np.array_equal(
        toxicity.load_model(spark, path).scores(texts), model.scores(texts)
    )
    with pytest.raises(FileExistsError):
        toxicity.save_model(spark, model, path)


def test_learns_low_frequency_insults_in_large_vocabulary(spark):
    # Synthetic insults built from random letters. The first 100 are twice as frequent as the rest.
    insults = [
        "".join(letters)
        for letters in np.random.default_rng(1).choice(
            list("bcdfghjklmnpqrstvwxz"), (300, 8)
        )
    ]
    injected_insults = insults * 5 + insults[:100] * 5 + [""] * 2000
    rows = [
        (i, f"{generate_text(i, 20)} {insult}")
        for i, insult in enumerate(injected_insults)
    ]
    labels_df = make_labels_df(
        spark, [(i, int(bool(insult))) for i, insult in enumerate(injected_insults)]
    )
    model = toxicity.train(documents(spark, rows), labels_df)
    toxic_scores = model.scores(
        pa.array([f"{generate_text(insult, 20)} {insult}" for insult in insults[100:]])
    )
    clean_scores = model.scores(
        pa.array([generate_text(insult, 21) for insult in insults[100:]])
    )
    assert (
        np.sum(toxic_scores >= toxicity.THRESHOLD) >= 194
        and np.sum(clean_scores >= toxicity.THRESHOLD) <= 2
    )


def test_distributed_training_matches_driver_training(training_set, monkeypatch):
    config = toxicity.TrainingConfig(epochs=3)
    driver_model = toxicity.train(*training_set, config)
    monkeypatch.setattr(toxicity, "_MAX_COLLECTED_ENTRIES", 0)
    distributed_model = toxicity.train(*training_set, config)
    assert np.allclose(distributed_model.vectors, driver_model.vectors) and np.allclose(
        distributed_model.bias, driver_model.bias
    )


def test_model_trained_on_small_sample_separates_classes(training_set):
    model = toxicity.train(
        *training_set,
        toxicity.TrainingConfig(max_documents_per_class=40, max_subwords=150),
    )
    clean_score, toxic_score = model.scores(
        pa.array([make_text(2000, None), make_text(2000, INSULTS)])
    )
    assert len(model.buckets) <= 150 and clean_score < 0.3 < 0.7 < toxic_score


@pytest.mark.parametrize("rows", [[], [(1, "one class only")]])
def test_scores_are_neutral_when_a_training_class_is_missing(spark, rows):
    docs_df = documents(spark, rows)
    model = toxicity.train(docs_df, make_labels_df(spark, [(1, 1)]))
    assert [
        row.score for row in toxicity.score_documents(docs_df, model).collect()
    ] == [0.5] * len(rows)
