"""Tests for the pipeline, using a synthetic corpus with one test case per stage."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from runledger.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from runledger.sources import scratch
from runledger.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    replace_random_words,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
)

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = [(i, generate_text(i, 100)) for i in range(100)] + [
    (100, f"{generate_text(100, 90)} {PASSAGE}")
]
# The toxic term is synthetic.
TOXIC_DOCS = [(i, f"{generate_text(i, 40)} grumblewort") for i in range(200, 240)]
DUPLICATE_DOCS = [
    (300, generate_text(5, 100)),
    (301, replace_random_words(generate_text(6, 100), 1, 0)),
]
REPEATED_PASSAGE_DOC = (400, f"{PASSAGE} {generate_text(400, 90)}")
CONTAMINATED_DOC = (500, f"{generate_text(500, 50)} {ITEM}")


def write_tables(spark, data_dir, rows):
    labels = [(doc_id, 1, int((doc_id, text) in TOXIC_DOCS)) for doc_id, text in rows]
    documents(spark, rows).write.parquet(DOCUMENTS.path_in(data_dir))
    spark.createDataFrame(labels, LABELS.schema).write.parquet(LABELS.path_in(data_dir))
    spark.createDataFrame([(1, ITEM)], BENCHMARK.schema).write.parquet(
        BENCHMARK.path_in(data_dir)
    )


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        REPEATED_PASSAGE_DOC,
        CONTAMINATED_DOC,
        *edge_case_rows(),
    ]
    write_tables(spark, str(tmp_path), rows)
    retained_rows = [*CLEAN_DOCS, *set(edge_case_rows())]
    trimmed_doc = (400, generate_text(400, 90))
    expected_by_stage = [
        [row for row in rows if row not in TOXIC_DOCS],
        [*retained_rows, REPEATED_PASSAGE_DOC, CONTAMINATED_DOC],
        [*retained_rows, trimmed_doc, CONTAMINATED_DOC],
        [*retained_rows, trimmed_doc],
    ]
    docs_df = input_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    for (_, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.filter(F.col("n_chars") != F.length("text")).isEmpty()
        )
        assert to_sorted_tuples(docs_df.select("doc_id", "text")) == to_sorted_tuples(
            expected_rows
        )

    encoded_df = corpus_pipeline.encode(spark, docs_df, str(tmp_path)).select(
        "doc_id", "decoded_sha256"
    )
    digests = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in expected_by_stage[-1]
    ]
    assert to_sorted_tuples(encoded_df) == to_sorted_tuples(digests)


@pytest.mark.parametrize(
    "rows, kept",
    [([], []), ([(1, "same text"), (2, "Same  text"), CONTAMINATED_DOC], [1])],
)
def test_run_applies_all_stages(spark, tmp_path, rows, kept):
    write_tables(spark, str(tmp_path), rows)
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == kept


def test_only_previous_stage_output_remains_on_disk(spark, tmp_path, monkeypatch):
    write_tables(spark, str(tmp_path), CLEAN_DOCS)
    scratch_dir = tmp_path / "shared"
    table_counts = []

    def drop_one(spark, docs_df, data_dir):
        table_counts.append(len(list(scratch_dir.glob("*/data"))))
        return materialize(docs_df).filter(F.col("doc_id") != len(table_counts))

    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(scratch_dir))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("drop_one", drop_one)] * 4)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(CLEAN_DOCS) - 4
    assert table_counts == [0, 1, 1, 1] and len(list(scratch_dir.glob("*/data"))) == 1
