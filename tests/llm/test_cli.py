"""End-to-end tests for the corpus CLI commands. The texts, the toxic term and the archive are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from runledger.llm.cli import main
from runledger.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from runledger.llm.token_store import read_token_store
from runledger.llm.warc import read_warc
from tests.llm.corpus import generate_text
from tests.llm.test_archives import HTTP_HEADER, make_filedesc_record, record
from tests.llm.test_pipeline import (
    CLEAN_DOCS,
    DUPLICATE_DOCS,
    CONTAMINATED_DOC,
    REPEATED_PASSAGE_DOC,
    TOXIC_DOCS,
    write_tables,
)

SHORT_DOC = (600, "too short")
LICENSED_DOC = (
    700,
    f"{generate_text(700, 40)}\nLicensed under the Apache License, Version 2.0.",
)
TEXTS = dict(
    [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        REPEATED_PASSAGE_DOC,
        CONTAMINATED_DOC,
        SHORT_DOC,
        LICENSED_DOC,
    ]
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    write_tables(spark, corpus_dir, TEXTS.items())
    return corpus_dir


@pytest.fixture
def run(corpus, tmp_path):
    """Provide a function that runs a CLI command on the corpus and returns its output path."""

    def run_command(*args):
        main(
            [
                *args,
                "--documents",
                DOCUMENTS.path_in(corpus),
                "--output",
                str(tmp_path / "result"),
            ]
        )
        return str(tmp_path / "result")

    return run_command


def column(spark, path, column_name):
    return dict(spark.read.parquet(path).select("doc_id", column_name).collect())


def get_dropped_docs(spark, path):
    return sorted(TEXTS.items() - column(spark, path, "text").items())


def test_drop_toxic_applies_model_from_train_toxicity(spark, corpus, run, tmp_path):
    model_args = ["--model", str(tmp_path / "model.npz")]
    main(
        [
            "train-toxicity",
            "--documents",
            DOCUMENTS.path_in(corpus),
            "--labels",
            LABELS.path_in(corpus),
            *model_args,
        ]
    )
    assert get_dropped_docs(spark, run("drop-toxic", *model_args)) == TOXIC_DOCS


def test_near_duplicates_are_dropped(spark, run):
    assert get_dropped_docs(spark, run("drop-near-duplicates")) == DUPLICATE_DOCS


def test_contaminated_documents_are_dropped(spark, corpus, run):
    assert get_dropped_docs(
        spark, run("decontaminate", "--benchmark", BENCHMARK.path_in(corpus))
    ) == [CONTAMINATED_DOC]


def test_cut_repeats_keeps_passages_below_min_words(spark, run):
    texts = column(spark, run("cut-repeats", "--min-words", "70"), "text")
    assert REPEATED_PASSAGE_DOC in texts.items() and DUPLICATE_DOCS[0][0] not in texts


def test_judge_quality_rejects_only_short_document(spark, run):
    assert column(spark, run("judge-quality"), "kept") == {
        doc_id: doc_id != SHORT_DOC[0] for doc_id in TEXTS
    }


def test_scan_licenses_lists_licenses_per_document(spark, run):
    licenses = column(spark, run("scan-licenses"), "licenses")
    assert licenses == dict.fromkeys(TEXTS, []) | {LICENSED_DOC[0]: ["Apache-2.0"]}


def test_encode_matches_tokenizer(spark, run, tokenizer):
    assert column(spark, run("encode"), "ids") == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in TEXTS.items()
    }


def test_store_tokens_appends_end_id(spark, run, tokenizer):
    stored_df = read_token_store(spark, run("store-tokens", "--end-id", "7")).select(
        "doc_id", "ids"
    )
    assert dict(stored_df.collect()) == {
        doc_id: [*tokenizer.encode(text).ids, 7] for doc_id, text in TEXTS.items()
    }


def test_shard_writes_all_documents_and_refuses_to_overwrite(spark, run):
    shards = column(spark, run("shard", "--shards", "3"), "shard")
    assert shards.keys() == TEXTS.keys() and set(shards.values()) == {0, 1, 2}
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("shard", "--shards", "4")


def test_convert_arc_reports_skipped_count(spark, tmp_path, capsys):
    (tmp_path / "old.arc").write_bytes(
        make_filedesc_record(1)
        + b"junk\n"
        + record(1, "http://a.example/", HTTP_HEADER + b"page")
    )
    main(
        [
            "convert-arc",
            "--arc",
            str(tmp_path / "old.arc"),
            "--output",
            str(tmp_path / "warc"),
        ]
    )
    responses_df = read_warc(spark, str(tmp_path / "warc")).filter(
        "record_type = 'response'"
    )
    assert [row.payload for row in responses_df.collect()] == [
        b"page"
    ] and "skipped 1 " in capsys.readouterr().out
