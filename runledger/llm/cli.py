"""Prepare a text corpus for the training of language models, one step at a time."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from runledger.llm import (
    arc_conversion,
    bpe,
    decontamination,
    licenses,
    near_duplicates,
    quality,
    sharding,
    substrings,
    token_store,
    toxicity,
)
from runledger.llm.tokens import DEFAULT_TOKENIZER
from runledger.session import build_session
from runledger.sources.sinks import write_table

_OPTIONS = {
    "--documents": {
        "required": True,
        "help": "a Parquet table with doc_id, text and any other columns",
    },
    "--output": {"required": True, "help": "an unused path for the result"},
    "--arc": {"required": True, "nargs": "+", "help": "ARC files, or folders of them"},
    "--host": {
        "default": "source",
        "help": "the column that names a document's host (default: %(default)s)",
    },
    "--labels": {
        "required": True,
        "help": "a Parquet table with doc_id and toxic, 0 or 1",
    },
    "--model": {"required": True, "help": "the file of the toxicity model"},
    "--threshold": {
        "type": float,
        "default": toxicity.THRESHOLD,
        "help": "least toxic score (default: %(default)s)",
    },
    "--min-words": {
        "type": int,
        "default": substrings.MIN_WORDS,
        "help": "shortest passage (default: %(default)s)",
    },
    "--length": {
        "help": "a column with the characters of the text, to be kept up to date"
    },
    "--benchmark": {"required": True, "help": "a Parquet table with item_id and text"},
    "--tokenizer": {
        "help": f"a tokenizer's JSON file (default: {DEFAULT_TOKENIZER} in $TOKENIZER_DIR)"
    },
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the id that follows every document",
    },
    "--shards": {"type": int, "required": True, "help": "the number of shards"},
}


def _convert_arc(spark: SparkSession, args: Namespace) -> None:
    """Convert ARC files to WARC, deduplicating repeated payloads."""
    result = arc_conversion.convert_arc_to_warc(spark, args.arc, args.output)
    print(
        f"Wrote {len(result.files)} files, and skipped {result.damaged.count()} damaged stretches."
    )


def _evaluate_quality(spark: SparkSession, args: Namespace) -> None:
    """Compute quality metrics and a keep flag for each document, and strip boilerplate from its text."""
    write_table(
        quality.apply_quality_rules(_read_documents(spark, args), args.host),
        args.output,
    )


def _scan_licenses(spark: SparkSession, args: Namespace) -> None:
    """List the licenses mentioned in each document."""
    write_table(licenses.scan_licenses(_read_documents(spark, args)), args.output)


def _train_toxicity(spark: SparkSession, args: Namespace) -> None:
    """Fit a toxicity model to labelled documents, and save it."""
    toxicity.save_model(
        spark,
        toxicity.train(_read_documents(spark, args), spark.read.parquet(args.labels)),
        args.model,
    )


def _drop_toxic(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that a saved model classifies as toxic."""
    model = toxicity.load_model(spark, args.model)
    write_table(
        toxicity.drop_toxic(_read_documents(spark, args), model, args.threshold),
        args.output,
    )


def _drop_near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each group of near duplicates."""
    write_table(
        near_duplicates.drop_near_duplicates(_read_documents(spark, args)), args.output
    )


def _remove_repeated_passages(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate long passages, keeping each only in the first document that contains it."""
    write_table(
        substrings.remove_repeated_passages(
            _read_documents(spark, args), args.min_words, args.length
        ),
        args.output,
    )


def _decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(args.benchmark)
    write_table(
        decontamination.drop_contaminated(_read_documents(spark, args), benchmark),
        args.output,
    )


def _encode(spark: SparkSession, args: Namespace) -> None:
    """Write each document's token ids as Parquet."""
    write_table(
        bpe.encode_documents(_read_documents(spark, args), args.tokenizer), args.output
    )


def _store_tokens(spark: SparkSession, args: Namespace) -> None:
    """Write token ids to compressed files that support random access by document."""
    token_store.write_token_store(
        _read_documents(spark, args), args.output, args.end_id, args.tokenizer
    )


def _shard(spark: SparkSession, args: Namespace) -> None:
    """Partition the documents into one directory per shard."""
    sharding.write_shards(_read_documents(spark, args), args.output, args.shards)


_STEP_OPTIONS = ("--documents", "--output")
_COMMANDS = {
    "convert-arc": (_convert_arc, ("--arc", "--output")),
    "judge-quality": (_evaluate_quality, (*_STEP_OPTIONS, "--host")),
    "scan-licenses": (_scan_licenses, _STEP_OPTIONS),
    "train-toxicity": (_train_toxicity, ("--documents", "--labels", "--model")),
    "drop-toxic": (_drop_toxic, (*_STEP_OPTIONS, "--model", "--threshold")),
    "drop-near-duplicates": (_drop_near_duplicates, _STEP_OPTIONS),
    "cut-repeats": (
        _remove_repeated_passages,
        (*_STEP_OPTIONS, "--min-words", "--length"),
    ),
    "decontaminate": (_decontaminate, (*_STEP_OPTIONS, "--benchmark")),
    "encode": (_encode, (*_STEP_OPTIONS, "--tokenizer")),
    "store-tokens": (_store_tokens, (*_STEP_OPTIONS, "--end-id", "--tokenizer")),
    "shard": (_shard, (*_STEP_OPTIONS, "--shards")),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    parser = ArgumentParser(prog="python -m runledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _read_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.documents)
