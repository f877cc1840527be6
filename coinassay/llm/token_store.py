"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

    dictionary.zstd    trained on a bounded sample of serialized id arrays
    frames/*.zst       a skippable frame with the dictionary's SHA-256, then one frame per document
    index/             Parquet: doc_id, start, n_tokens, and the file, offset and size of its frame
    manifest.json      the dictionary and tokenizer hashes, the id type and the totals

The dictionary lets even short documents compress well individually, so fetching any document takes
one seek and one small read. A whole file can also be decompressed with `zstd -d -D dictionary.zstd`.

Each task attempt writes uniquely named files, and only those from the attempt that Spark commits
are indexed, so executor loss and retries are safe. The manifest is written last.
"""

import hashlib
import json
import struct
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinassay.functions.numbers import array_literal
from coinassay.llm.arrays import sizes_to_offsets, chunk_slices, find_run_offsets
from coinassay.llm.sampling import sample_rows, sample_texts
from coinassay.llm.tasks import (
    PORTION_BYTES,
    BroadcastModel,
    split_batches_by_bytes,
    sanitize_utf8,
    limit_arrow_batch_size,
)
from coinassay.llm.tokens import Encoder, unpack_token_ids, pack_token_ids
from coinassay.session import get_shuffle_partitions
from coinassay.sources.filesystem import Location
from coinassay.sources.scratch import stage_to_scratch

_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, file string, offset long, size long"
)

# Four-byte magic number that marks a frame for zstandard decoders to skip.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50


@dataclass(frozen=True)
class CompressionConfig:
    """Settings for dictionary training and compression.

    sample_documents, sample_bytes: the maximum documents and text bytes in the training sample.
    dictionary_bytes: the maximum dictionary size.
    level: the zstandard compression level.
    """

    sample_documents: int = 2_000
    sample_bytes: int = 4 << 20
    dictionary_bytes: int = 64 << 10
    level: int = 3


@dataclass(frozen=True)
class _FrameFiles:
    """Reader and writer for a store's frame files, usable from any process."""

    uri: str
    dictionary: bytes
    dtype: np.dtype

    @property
    def header(self) -> bytes:
        """The skippable frame that starts every file and holds the dictionary's SHA-256."""
        digest = hashlib.sha256(self.dictionary).digest()
        return struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, len(digest)) + digest

    def write(
        self, batches: Iterator[pa.RecordBatch], encoder: BroadcastModel, level: int
    ) -> Iterator[pa.RecordBatch]:
        """Write a sorted partition to one file and yield its index rows, with `start` from 0."""
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.zst"
        compression_dict = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True
        )
        file, start = None, 0
        with ExitStack() as stack:
            for batch in split_batches_by_bytes(batches, "text"):
                if file is None:
                    file = stack.enter_context(
                        _open_output_stream(f"{self.uri}/{file_name}")
                    )
                    file.write(self.header)
                encoded = encoder.value.encode(batch["text"])
                frames = [compressor.compress(ids) for ids in encoded.to_pylist()]
                token_offsets = start + unpack_token_ids(encoded, self.dtype)[1]
                byte_offsets = file.tell() + sizes_to_offsets(
                    [len(frame) for frame in frames]
                )
                file.write(b"".join(frames))
                start = token_offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "start": token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                        "file": pa.repeat(file_name, len(batch)),
                        "offset": byte_offsets[:-1],
                        "size": np.diff(byte_offsets),
                        "part": np.full(len(batch), partition_id, np.int32),
                    }
                )

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read the documents for the given index rows, fetching contiguous frames in one read."""
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        for batch in batches:
            run_offsets = find_run_offsets(
                batch["file"].dictionary_encode().indices.to_numpy()
            )
            for start, stop in zip(run_offsets, run_offsets[1:]):
                file_name = batch["file"][start].as_py()
                with _open_input_file(f"{self.uri}/{file_name}") as file:
                    if file.read(len(self.header)) != self.header:
                        raise ValueError(
                            f"{file_name} was written with another dictionary"
                        )
                    for index_rows in _group_contiguous_frames(batch[start:stop]):
                        yield self._unpack(file, index_rows, decompressor)

    def _unpack(
        self,
        file: pa.NativeFile,
        index_rows: pa.RecordBatch,
        decompressor: zstandard.ZstdDecompressor,
    ) -> pa.RecordBatch:
        byte_offsets = sizes_to_offsets(index_rows["size"].to_numpy()).tolist()
        data = memoryview(
            file.read_at(byte_offsets[-1], index_rows["offset"][0].as_py())
        )
        decompressed = [
            decompressor.decompress(data[start:stop])
            for start, stop in zip(byte_offsets, byte_offsets[1:])
        ]
        ids, token_offsets = unpack_token_ids(
            pa.array(decompressed, pa.large_binary()), self.dtype
        )
        columns = [
            index_rows["doc_id"],
            index_rows["start"],
            np.diff(token_offsets),
            pack_token_ids(ids, token_offsets),
        ]
        return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


class TokenStore:
    """Reader for a token store. Fails to open if it is incomplete or the dictionary hash differs."""

    def __init__(self, spark: SparkSession, folder: str):
        self._root = Location(spark, folder)
        self.manifest = json.loads((self._root / "manifest.json").read_text())
        with _open_input_file((self._root / "dictionary.zstd").qualified()) as file:
            dictionary = file.read()
        if hashlib.sha256(dictionary).hexdigest() != self.manifest["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary in {folder} is not the one that its manifest names"
            )
        dtype = np.dtype(self.manifest["id_type"])
        self._frames = _FrameFiles(
            (self._root / "frames").qualified(), dictionary, dtype
        )

    def index(self) -> DataFrame:
        """Return the index of each document's global token offset and file location."""
        return self._root.spark.read.schema(_INDEX_SCHEMA).parquet(
            (self._root / "index").path
        )

    def read(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Read and decompress all documents, or only those whose `doc_id` is in `doc_ids`.

        Each row has `doc_id`, `start`, `n_tokens` and `ids`, as little-endian 32-bit integers.
        """
        index = self.index()
        if doc_ids is not None:
            index = index.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
        # Repartition because task cost depends on the frames to decompress, not on the index size.
        index_by_file = index.repartition(
            get_shuffle_partitions(index.sparkSession), "file"
        )
        return index_by_file.sortWithinPartitions("start").mapInArrow(
            self._frames.read, "doc_id long, start long, n_tokens long, ids binary"
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    compression: CompressionConfig = CompressionConfig(),
) -> TokenStore:
    """Tokenize full texts and write them to a new or empty `folder`, one file per shuffle partition.

    Documents are sorted by ascending `doc_id`, nulls first, and `start` is the number of tokens in
    all preceding documents. Rows with the same id are all stored, ordered by text hash, which also
    spreads a skewed id across files. A null or empty text is stored as just the end id. The folder
    must be on a file system accessible to both Spark and PyArrow.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    root = Location(spark, folder)
    if root.names():
        raise FileExistsError(f"{folder} is not empty")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    dictionary = _train_dictionary(texts, encoder, compression)
    (root / "frames").make_folder()
    with _open_output_stream((root / "dictionary.zstd").qualified()) as file:
        file.write(dictionary)

    frame_files = _FrameFiles((root / "frames").qualified(), dictionary, encoder.dtype)
    num_partitions = get_shuffle_partitions(spark)
    partition_index = (
        texts.withColumn("turn", F.xxhash64("text"))
        .repartitionByRange(num_partitions, "doc_id", "turn")
        .sortWithinPartitions("doc_id", "turn", "text")
        .select("doc_id", sanitize_utf8("text").alias("text"))
        .mapInArrow(
            partial(
                frame_files.write,
                encoder=BroadcastModel(spark, encoder),
                level=compression.level,
            ),
            f"{_INDEX_SCHEMA}, part int",
        )
    )
    partition_index = stage_to_scratch(partition_index, "frames")
    totals = np.zeros((num_partitions, 3), np.int64)
    aggregates = F.count("*"), F.sum("n_tokens"), F.sum("size")
    for partition_id, *partition_totals in (
        partition_index.groupBy("part").agg(*aggregates).collect()
    ):
        totals[partition_id] = partition_totals
    partition_offset = array_literal(sizes_to_offsets(totals[:, 1]).tolist(), "long")[
        F.col("part")
    ]
    index = partition_index.withColumn("start", F.col("start") + partition_offset).drop(
        "part"
    )
    index.write.parquet((root / "index").path)

    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": encoder.sha256,
        "id_type": encoder.dtype.str,
        "end_id": encoder.end_id,
        **dict(
            zip(("documents", "tokens", "frame_bytes"), totals.sum(axis=0).tolist())
        ),
    }
    (root / "manifest.json").write_text(json.dumps(manifest, indent=2))
    return TokenStore(spark, folder)


def _train_dictionary(
    texts: DataFrame, encoder: Encoder, compression: CompressionConfig
) -> bytes:
    sampled_ids = sample_rows(
        texts.select("doc_id"), compression.sample_documents
    ).distinct()
    sample = (
        sample_texts(texts, sampled_ids, compression.sample_bytes)
        .toArrow()
        .sort_by("turn")
    )
    encoded_docs = encoder.encode(sample["text"].combine_chunks()).to_pylist()
    dict_size = min(compression.dictionary_bytes, sum(map(len, encoded_docs)) // 8)
    if len(encoded_docs) < 8 or dict_size < 1024:
        # Too little data to train on, so fall back to a zstandard raw-content dictionary.
        return b"".join(encoded_docs)[-compression.dictionary_bytes :].rjust(8, b"\0")
    return zstandard.train_dictionary(
        dict_size, encoded_docs, k=256, d=6, level=compression.level
    ).as_bytes()


def _group_contiguous_frames(index_rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split one file's index rows into size-bounded runs of contiguous frames."""
    sizes = index_rows["size"].to_numpy()
    run_offsets = find_run_offsets(
        index_rows["offset"].to_numpy() - sizes_to_offsets(sizes)[:-1]
    )
    token_counts = index_rows["n_tokens"].to_numpy()
    for start, stop in zip(run_offsets, run_offsets[1:]):
        for row_slice in chunk_slices(token_counts[start:stop], PORTION_BYTES):
            yield index_rows[start:stop][row_slice]


def _resolve(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve(uri)
    return filesystem.open_input_file(path)


def _open_output_stream(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve(uri)
    return filesystem.open_output_stream(path, compression=None)
