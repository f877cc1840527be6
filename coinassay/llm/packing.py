"""Pack related documents into training sequences using lexical retrieval.

The corpus is partitioned into shards of roughly equal token count, colocating documents with
similar vocabularies. Each shard builds a BM25 inverted index over token IDs, weighted by
corpus-wide statistics. Each sequence starts with a seed document and is filled with its most
relevant unused neighbours, as in Staniszewski et al., "Structured Packing in LLM Training Improves
Long Context Utilization" (2023). A neighbour that overflows the sequence is split and seeds the
next one, so only the last sequence of a shard needs padding.

Texts are tokenized once, and their token IDs are shuffled once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay.functions.numbers import array_literal
from coinassay.llm.arrays import (
    sizes_to_offsets,
    mix_hash,
    offsets_to_segment_ids,
    concat_ranges,
    count_unique,
)
from coinassay.llm.tasks import (
    BroadcastModel,
    split_batches_by_bytes,
    sanitize_utf8,
    limit_arrow_batch_size,
)
from coinassay.llm.tokens import ID_TYPE, Encoder, unpack_token_ids, pack_token_ids
from coinassay.session import get_shuffle_partitions
from coinassay.sources.scratch import stage_to_scratch

_NUM_TOPICS = 4_096
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "relevance double, ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, shard size and neighbour ranking parameters.

    window: maximum number of tokens per sequence.
    shard_tokens: approximate number of tokens that one task indexes at a time.
    query_terms: number of the seed document's highest-weighted terms used as the query.
    k1, b: BM25 term frequency saturation and length normalization parameters.
    """

    window: int = 4096
    shard_tokens: int = 2_000_000
    query_terms: int = 48
    k1: float = 1.2
    b: float = 0.75


class _CorpusStats(NamedTuple):
    """Corpus-wide statistics shared by all shards. Their size depends only on the vocabulary."""

    idf: np.ndarray
    mean_tokens: float
    dtype: np.dtype


def pack_documents(
    docs: DataFrame, encoder: Encoder, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Split documents into pieces and assign each piece to a sequence.

    Each piece has a `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens,
    its `sequence_id` and `offset` in that sequence, its BM25 `relevance` to the seed (null for the
    seed itself) and its token `ids` as little-endian 32-bit integers. Sequence IDs are unique but
    not contiguous.

    A null or empty text is encoded as just the end token, and a long text spans multiple sequences.
    Relevance ties are broken by document ID. Every row is packed, including duplicates and rows
    with a null ID.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts_df = docs.select(
        F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    encoded_df = texts_df.mapInArrow(
        partial(_encode_with_topic, encoder=BroadcastModel(spark, encoder)),
        "doc_id long, topic int, n_tokens long, ids binary",
    )
    encoded_df = stage_to_scratch(encoded_df, "token-ids")
    topic_stats_df = encoded_df.groupBy("topic").agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs")
    )
    token_counts, doc_counts = _to_dense_arrays(topic_stats_df, _NUM_TOPICS)
    doc_freqs = encoded_df.select("ids").mapInArrow(
        partial(
            _count_document_frequencies, dtype=encoder.dtype, terms=encoder.id_count
        ),
        "term long, docs long",
    )
    (doc_freqs,) = _to_dense_arrays(
        doc_freqs.groupBy("term").sum("docs"), encoder.id_count
    )
    idf = np.log1p((doc_counts.sum() - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
        np.float32
    )
    corpus_stats = _CorpusStats(
        idf, float(token_counts.sum() / max(1, doc_counts.sum())), encoder.dtype
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, corpus_stats, packing)

    num_shards = max(1, math.ceil(token_counts.sum() / packing.shard_tokens))
    return (
        encoded_df.select(
            _assign_shard(token_counts, num_shards).alias("shard"), "doc_id", "ids"
        )
        .repartitionById(min(num_shards, get_shuffle_partitions(spark)), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = PackingConfig.window
) -> DataFrame:
    """Return one row per `sequence_id` with `ids` (padded to `window`), `n_tokens` and `doc_ids`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id").agg(
            sorted_pieces, F.sum("length").alias("n_tokens")
        )
    ).select(
        "sequence_id",
        F.rpad(concatenated_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
    )


def _encode_with_topic(
    batches: Iterator[pa.RecordBatch], encoder: BroadcastModel
) -> Iterator[pa.RecordBatch]:
    """Tokenize texts and add `topic`, a MinHash of the token IDs that similar documents tend to share."""
    token_ranks = np.argsort(
        mix_hash(np.arange(1, encoder.value.id_count + 1, dtype=np.uint64))
    )
    token_ranks = token_ranks.clip(max=_NUM_TOPICS - 1).astype(np.int32)
    token_ranks[encoder.value.end_id] = _NUM_TOPICS - 1
    for batch in split_batches_by_bytes(batches, "text"):
        encoded = encoder.value.encode(batch["text"])
        ids, offsets = unpack_token_ids(encoded, encoder.value.dtype)
        topics = np.minimum.reduceat(token_ranks.take(ids), offsets[:-1])
        columns = [batch["doc_id"], topics, np.diff(offsets), encoded]
        yield pa.record_batch(columns, ["doc_id", "topic", "n_tokens", "ids"])


def _build_postings(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return postings as parallel arrays of term, document index and term frequency, sorted by term."""
    doc_bits = len(offsets).bit_length()
    key_type = np.uint32 if doc_bits + 8 * ids.itemsize <= 32 else np.int64
    keys, term_freqs = count_unique(
        ids.astype(key_type) << doc_bits | offsets_to_segment_ids(offsets, key_type)
    )
    return keys >> doc_bits, keys & (1 << doc_bits) - 1, term_freqs


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, terms: int
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(terms, np.int64)
    for batch in split_batches_by_bytes(batches, "ids"):
        doc_freqs += np.bincount(
            _build_postings(*unpack_token_ids(batch["ids"], dtype))[0], minlength=terms
        )
    yield pa.record_batch(
        {"term": np.flatnonzero(doc_freqs), "docs": doc_freqs[doc_freqs > 0]}
    )


def _to_dense_arrays(totals_df: DataFrame, size: int) -> np.ndarray:
    """Collect the value columns into dense arrays indexed by the first column, a key below `size`."""
    keys, *columns = (column.to_numpy() for column in totals_df.toArrow().columns)
    dense = np.zeros((len(columns), size), np.int64)
    dense[:, keys] = columns
    return dense


def _assign_shard(topic_tokens: np.ndarray, num_shards: int) -> Column:
    """Range-partition topics evenly by token count, splitting large topics by document hash."""
    offsets = array_literal(sizes_to_offsets(topic_tokens).tolist(), "long")
    start = offsets[F.col("topic")]
    stop = offsets[F.col("topic") + 1]
    position = start + F.pmod(F.xxhash64("doc_id", "ids"), stop - start)
    return F.floor(position / math.ceil(max(1, topic_tokens.sum()) / num_shards)).cast(
        "int"
    )


class _InvertedIndex:
    """BM25 inverted index over the documents of one shard."""

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        corpus_stats: _CorpusStats,
        packing: PackingConfig,
    ):
        self.ids = ids
        self.bounds = offsets
        self.idf = corpus_stats.idf
        self.packing = packing
        relative_lengths = (
            np.diff(offsets).astype(np.float32) / corpus_stats.mean_tokens
        )
        self.damping = packing.k1 * (1 - packing.b + packing.b * relative_lengths)
        terms, self.docs, term_freqs = _build_postings(ids, offsets)
        self.weights = self._weights(terms, term_freqs, self.damping.take(self.docs))
        self.sizes = np.bincount(terms, minlength=len(corpus_stats.idf))
        self.starts = sizes_to_offsets(self.sizes)

    def relevance(self, seed: int) -> np.ndarray:
        """Score every document against the seed's top-weighted terms that also occur in other documents."""
        terms, term_freqs = count_unique(
            self.ids[self.bounds[seed] : self.bounds[seed + 1]].astype(np.int32)
        )
        term_weights = self._weights(terms, term_freqs, self.damping[seed]) * (
            self.sizes[terms] > 1
        )
        query_terms = terms[
            np.argsort(-term_weights, kind="stable")[: self.packing.query_terms]
        ]
        postings = concat_ranges(self.starts[query_terms], self.sizes[query_terms])
        return np.bincount(
            self.docs[postings], self.weights[postings], len(self.damping)
        )

    def _weights(
        self, terms: np.ndarray, term_freqs: np.ndarray, length_norm: np.ndarray
    ) -> np.ndarray:
        term_freqs = term_freqs.astype(np.float32)
        return (
            self.idf.take(terms)
            * term_freqs
            * (self.packing.k1 + 1)
            / (term_freqs + length_norm)
        )


def _retrieval_order(
    index: _InvertedIndex, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return document indices in packing order, and each document's relevance to its seed."""
    doc_lengths = np.diff(index.bounds).tolist()
    is_packed = np.zeros(len(doc_lengths), bool)
    order, relevance, packed_tokens = [], [], 0

    def append_doc(doc_idx: int, score: float) -> None:
        nonlocal packed_tokens
        order.append(doc_idx)
        relevance.append(score)
        is_packed[doc_idx] = True
        packed_tokens += doc_lengths[doc_idx]

    while len(order) < len(doc_lengths):
        if packed_tokens % window == 0:
            append_doc(int(is_packed.argmin()), math.nan)
            continue
        scores = np.where(is_packed, -1.0, index.relevance(seed=order[-1]))
        sequence_end = packed_tokens - packed_tokens % window + window
        while packed_tokens < sequence_end and len(order) < len(doc_lengths):
            best_idx = int(scores.argmax())
            append_doc(best_idx, scores[best_idx])
            scores[best_idx] = -1.0
    return np.array(order), np.array(relevance)


def _pack_shard(
    shard: pa.Table, corpus_stats: _CorpusStats, packing: PackingConfig
) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    ids, offsets = unpack_token_ids(shard["ids"].combine_chunks(), corpus_stats.dtype)
    order, scores = _retrieval_order(
        _InvertedIndex(ids, offsets, corpus_stats, packing), packing.window
    )
    token_stream, doc_offsets = unpack_token_ids(
        shard["ids"].take(order).combine_chunks(), corpus_stats.dtype
    )
    piece_offsets = np.union1d(
        doc_offsets, np.arange(0, len(token_stream), packing.window)
    )
    doc_rank = np.searchsorted(doc_offsets, piece_offsets[:-1], "right") - 1
    sequence_idx, sequence_offset = np.divmod(piece_offsets[:-1], packing.window)
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(order[doc_rank]),
            "start": piece_offsets[:-1] - doc_offsets[doc_rank],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_rank],
            "sequence_id": pc.min(shard["shard"]).as_py() << 32 | sequence_idx,
            "offset": sequence_offset,
            "relevance": pa.array(scores[doc_rank], mask=sequence_offset == 0),
            "ids": pack_token_ids(token_stream, piece_offsets),
        }
    )
