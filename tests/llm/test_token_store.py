"""Tests for the token store, using round trips and direct file reads without Spark."""

import hashlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runledger.llm.token_store import HEADER, MAGIC, read_token_store, write_token_store
from tests.llm.corpus import documents, edge_case_rows, generate_text

ROWS = edge_case_rows() + [(i, generate_text(i, 5 + i % 40)) for i in range(400)]


def expected_entries(rows, tokenizer, end_id):
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in sorted_rows
    ]
    start_offsets = accumulate(map(len, sequences), initial=0)
    return [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(sorted_rows, start_offsets, sequences)
    ]


@pytest.fixture
def store(spark, tmp_path):
    write_token_store(documents(spark, ROWS), str(tmp_path / "token store"), end_id=2)
    return tmp_path / "token store"


def test_store_round_trips_ids_in_order_and_refuses_to_overwrite(
    spark, store, tokenizer
):
    entries = read_token_store(spark, str(store)).orderBy("start").collect()
    assert list(map(tuple, entries)) == expected_entries(ROWS, tokenizer, 2)
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ROWS), str(store), end_id=2)


def test_index_and_dictionary_allow_random_access_without_spark(store, tokenizer):
    dictionary = (store / "dictionary.zstd").read_bytes()
    (entry,) = pq.read_table(store / "index", filters=[("doc_id", "=", 37)]).to_pylist()
    content = (store / "data" / entry["file"]).read_bytes()
    assert HEADER.unpack_from(content) == (
        MAGIC,
        2,
        hashlib.sha256(dictionary).digest(),
    )

    frame = content[entry["offset"] : entry["offset"] + entry["length"]]
    token_bytes = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress(frame)
    assert (
        tokenizer.decode(np.frombuffer(token_bytes, "<u2")[:-1].tolist())
        == dict(ROWS)[37]
    )
    assert len(frame) < len(
        zstandard.ZstdCompressor(write_checksum=True).compress(token_bytes)
    )


def test_corrupt_frame_is_detected_and_other_documents_remain_readable(spark, store):
    (entry,) = pq.read_table(store / "index", filters=[("doc_id", "=", 37)]).to_pylist()
    with open(store / "data" / entry["file"], "r+b") as data_file:
        data_file.seek(entry["offset"] + entry["length"] // 2)
        data_file.write(b"damaged")
    intact_df = read_token_store(
        spark, str(store), where=F.col("doc_id").isin(36, 38, 399)
    )
    assert sorted(row.doc_id for row in intact_df.collect()) == [36, 38, 399]
    with pytest.raises(PythonException, match="ZstdError"):
        read_token_store(spark, str(store)).collect()


def test_supports_custom_tokenizer_and_ids_exceeding_uint16(
    spark, tmp_path, tokenizer_dir
):
    tokenizer_path = str(tokenizer_dir / "word_bpe_49k.json")
    rows = [(2, "Hello,  World"), (1, None)]
    write_token_store(
        documents(spark, rows), str(tmp_path / "store"), 70_000, tokenizer_path
    )
    entries = (
        read_token_store(spark, str(tmp_path / "store")).orderBy("start").collect()
    )
    assert list(map(tuple, entries)) == expected_entries(
        rows, Tokenizer.from_file(tokenizer_path), 70_000
    )


def test_empty_input(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path / "store"), end_id=2)
    assert read_token_store(spark, str(tmp_path / "store")).collect() == []
