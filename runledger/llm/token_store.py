"""Binary storage for token ids, with random access by document.

Each document is a separate zstandard frame. Short documents compress poorly on their own, so all frames
share a dictionary trained on the corpus's token id arrays. A store is a directory containing:

- ``dictionary.zstd``;
- ``data/part-N.tokens``: a ``HEADER``, then the frames in ascending order of ``doc_id``;
- ``index``, in Parquet: each document's file, frame offset and length, and token offset within that file;
- ``files``, in Parquet: each file's global token offset;
- ``manifest.json``, written last: the dictionary's SHA-256, the bytes per id, and the EOS token id.
"""

import hashlib
import json
import struct
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runledger.llm import task_files
from runledger.llm.batches import (
    BATCH_BYTES,
    Batches,
    to_binary_array,
    map_batches,
    map_partitions,
    lengths_to_offsets,
)
from runledger.llm.documents import with_document_key
from runledger.llm.tokens import (
    ID_TYPE,
    SegmentCache,
    TokenIds,
    ids_type,
    broadcast_tokenizer,
    splits_at_words,
)
from runledger.operators.joins import join_lookup_by_size
from runledger.session import get_shuffle_partitions
from runledger.sources import files
from runledger.sources.sinks import write_table
from runledger.sources.tables import Table

# The magic bytes, the bytes per little-endian id, and the SHA-256 of the dictionary.
HEADER = struct.Struct("<7sB32s")
MAGIC = b"TOKZSD1"
INDEX = Table(
    "index",
    "doc_id BIGINT, file STRING, offset BIGINT, length BIGINT, first BIGINT, n_tokens BIGINT",
)
FILES = Table("files", "file STRING, tokens_before BIGINT")


@dataclass(frozen=True)
class CompressionConfig:
    """Frame compression settings. These do not affect the token ids that are read back.

    Attributes:
        level: Zstandard compression level.
        dictionary_bytes: Maximum dictionary size.
        sample_documents: Maximum number of documents sampled to train the dictionary.
        sample_text_bytes: Maximum text size of a sampled document, since only short documents need the dictionary.
    """

    level: int = 3
    dictionary_bytes: int = 112 * 1024
    sample_documents: int = 3000
    sample_text_bytes: int = 8192


@dataclass(frozen=True)
class _Manifest:
    dictionary_sha256: str
    id_bytes: int
    end_id: int

    @property
    def header(self) -> bytes:
        return HEADER.pack(MAGIC, self.id_bytes, bytes.fromhex(self.dictionary_sha256))


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    compression: CompressionConfig = CompressionConfig(),
) -> None:
    """Encode each text with the tokenizers library, without truncation, append ``end_id``, and write a new store.

    Null and empty texts are stored as just ``end_id``. Rows are sorted by ``doc_id``, nulls first, then by
    text. Duplicate rows are preserved. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    folder_uri = task_files.new_folder(spark, path)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer.value).get_vocab().values())
        < 2**16
        else 4
    )
    serialize = partial(
        _serialize, tokenizer=tokenizer, end_id=end_id, id_bytes=id_bytes
    )

    texts_df = with_document_key(docs).drop("variant")
    dictionary = _train_dictionary(texts_df, serialize, compression)
    manifest = _Manifest(hashlib.sha256(dictionary).hexdigest(), id_bytes, end_id)
    files.create_file_atomically(spark, f"{path}/dictionary.zstd", dictionary)

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            compression.level, zstd_dict, write_checksum=True, write_dict_id=False
        )
        return _write_frames(
            map(serialize, batches), compressor, f"{folder_uri}/data", manifest
        )

    # Range-partition on only a prefix of the text, because Spark collects a sample of the keys to the driver.
    partitioned_df = texts_df.repartitionByRange(
        get_shuffle_partitions(spark), "doc_id", F.left("text", F.lit(32))
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    write_table(
        map_partitions(sorted_df, write_partition, INDEX.schema), f"{path}/{INDEX.name}"
    )

    token_counts_df = (
        INDEX.read(spark, f"{path}/{INDEX.name}")
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    token_offset = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    write_table(
        token_counts_df.select("file", token_offset.alias("tokens_before")),
        f"{path}/{FILES.name}",
    )
    files.create_file_atomically(
        spark, f"{path}/manifest.json", json.dumps(asdict(manifest)).encode()
    )


def read_token_store(
    spark: SparkSession, path: str, where: Column | None = None, packed: bool = False
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``where`` is a predicate on ``doc_id`` or ``n_tokens``. It is pushed down to the index, so only matching
    frames are read. Files that are corrupt or were written with a different dictionary raise an error.
    """
    manifest = _Manifest(**json.loads(files.read_bytes(spark, f"{path}/manifest.json")))
    dictionary = files.read_bytes(spark, f"{path}/dictionary.zstd")
    if hashlib.sha256(dictionary).hexdigest() != manifest.dictionary_sha256:
        raise ValueError(
            f"The dictionary at {path} is not the one that the store was written with"
        )
    folder_uri = files.get_qualified_uri(spark, f"{path}/data")

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for entries, frames in chain.from_iterable(
            _read_frames(batch, folder_uri, manifest) for batch in batches
        ):
            arrays = [
                np.frombuffer(decompressor.decompress(frame), f"<u{manifest.id_bytes}")
                for frame in frames
            ]
            token_counts = np.array([len(array) for array in arrays])
            ids = TokenIds(
                np.concatenate(arrays).astype(ID_TYPE), lengths_to_offsets(token_counts)
            ).to_arrow(packed)
            columns = {
                "doc_id": entries["doc_id"],
                "start": entries["start"],
                "n_tokens": token_counts,
                "ids": ids,
            }
            yield pa.record_batch(columns)

    index_df = INDEX.read(spark, f"{path}/{INDEX.name}").filter(
        F.lit(True) if where is None else where
    )
    joined_df = join_lookup_by_size(
        index_df, FILES.read(spark, f"{path}/{FILES.name}"), ["file"]
    )
    sorted_df = joined_df.withColumn(
        "start", F.col("tokens_before") + F.col("first")
    ).sortWithinPartitions("start")
    return map_partitions(
        sorted_df,
        read_partition,
        f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {ids_type(packed)}",
    )


def _serialize(
    batch: pa.RecordBatch, tokenizer: Broadcast, end_id: int, id_bytes: int
) -> pa.RecordBatch:
    ids = _build_library_encoder(tokenizer.value)(batch["text"])
    ids_with_eos = np.insert(
        ids.values.astype(f"<u{id_bytes}"), ids.offsets[1:], end_id
    )
    arrays = to_binary_array(ids_with_eos, ids.offsets + np.arange(len(ids.offsets)))
    return pa.record_batch({"doc_id": batch["doc_id"], "array": arrays})


@lru_cache(maxsize=1)
def _build_library_encoder(tokenizer_json: str) -> Callable[[pa.Array], TokenIds]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_segments(segments: list[str]) -> TokenIds:
        encoding = tokenizer.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(segments)
        )
        return TokenIds(
            np.array(encoding.ids, ID_TYPE), lengths_to_offsets(token_counts)
        )

    def encode_texts(texts: pa.Array) -> TokenIds:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return TokenIds.from_arrow(pa.array(ids, pa.list_(pa.int64())))

    return (
        SegmentCache(encode_segments).encode
        if splits_at_words(json.loads(tokenizer_json))
        else encode_texts
    )


def _train_dictionary(
    df: DataFrame,
    serialize: Callable[[pa.RecordBatch], pa.RecordBatch],
    compression: CompressionConfig,
) -> bytes:
    fraction = min(1.0, compression.sample_documents / max(df.count(), 1))
    sample_df = df.sample(fraction=fraction, seed=0).filter(
        F.octet_length("text") <= compression.sample_text_bytes
    )
    serialized_df = map_batches(
        sample_df, serialize, "doc_id BIGINT, array BINARY"
    ).orderBy(F.xxhash64("array"))
    samples = (
        serialized_df.limit(compression.sample_documents).toArrow()["array"].to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            compression.dictionary_bytes, samples, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Any bytes can serve as a dictionary, so fall back to the raw samples.
        return b"".join(samples)[: compression.dictionary_bytes]


def _write_frames(
    batches: Batches,
    compressor: zstandard.ZstdCompressor,
    folder_uri: str,
    manifest: _Manifest,
) -> Iterator[pa.RecordBatch]:
    """Write the task's data file and yield its index entries. Empty partitions produce no file."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = task_files.get_task_file_name(".tokens")
    byte_offset = HEADER.size
    token_offset = 0
    with task_files.create(folder_uri, file_name) as stream:
        stream.write(manifest.header)
        for batch in chain([first_batch], batches):
            arrays = batch["array"].to_pylist()
            frames = [compressor.compress(array) for array in arrays]
            stream.write(b"".join(frames))
            byte_offsets = byte_offset + lengths_to_offsets(
                np.array([len(frame) for frame in frames])
            )
            token_offsets = token_offset + lengths_to_offsets(
                np.array([len(array) // manifest.id_bytes for array in arrays])
            )
            byte_offset, token_offset = byte_offsets[-1], token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(file_name, batch.num_rows),
                    "offset": byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                    "first": token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                }
            )


def _read_frames(
    entries: pa.RecordBatch, folder_uri: str, manifest: _Manifest
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield index entries with their frames, coalescing contiguous frames into one read up to the batch size."""
    file_names = entries["file"].to_numpy(zero_copy_only=False)
    offsets = entries["offset"].to_numpy()
    ends = offsets + entries["length"].to_numpy()
    batch_ids = (
        np.cumsum(entries["n_tokens"].to_numpy()) * ID_TYPE.itemsize // BATCH_BYTES
    )
    boundaries = (
        np.flatnonzero(
            (file_names[1:] != file_names[:-1])
            | (offsets[1:] != ends[:-1])
            | (np.diff(batch_ids) > 0)
        )
        + 1
    )
    read_ranges = zip([0, *boundaries], [*boundaries, len(file_names)])
    for file_name, file_ranges in groupby(
        read_ranges, key=lambda read_range: file_names[read_range[0]]
    ):
        with task_files.open_file(folder_uri, file_name) as stream:
            if stream.read_at(HEADER.size, 0) != manifest.header:
                raise ValueError(
                    f"{file_name} was not written with this store's dictionary"
                )
            for start, stop in file_ranges:
                data = np.frombuffer(
                    stream.read_at(ends[stop - 1] - offsets[start], offsets[start]),
                    np.uint8,
                )
                frames = to_binary_array(
                    data,
                    np.minimum(
                        np.append(0, ends[start:stop] - offsets[start]), len(data)
                    ),
                )
                yield entries.slice(start, stop - start), frames.to_pylist()
