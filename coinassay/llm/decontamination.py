"""Benchmark decontamination by greedy string tiling, which also catches reordered passages.

Documents are joined to test items on seeds: shared n-grams of `min_match` words. A pair whose
seeds could cover enough of the item is then tiled as in Wise, "String Similarity via Greedy
String Tiling and Running Karp-Rabin Matching" (1993). Case and punctuation are ignored.

The seed index is broadcast in blocks of bounded size, so the corpus is never shuffled and a
passage shared by many documents does not cause skew.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coinassay.llm.arrays import (
    HASH_MULTIPLIER,
    HashIndex,
    offsets_to_segment_ids,
    chunk_slices,
    concat_ranges,
    find_run_offsets,
    segment_sums,
    count_unique,
)
from coinassay.llm.tasks import (
    BroadcastModel,
    split_batches_by_bytes,
    sanitize_utf8,
    limit_arrow_batch_size,
)
from coinassay.llm.words import WordBatch, ngram_hashes, split_words
from coinassay.sources.scratch import stage_to_scratch

_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
_MAX_SEED_HITS_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class TilingConfig:
    """Settings for deciding whether a document contains a test item.

    min_match: minimum tile length in words. Shorter items never match.
    threshold: minimum fraction of an item's words that a single document's tiles must cover.
    block_bytes: approximate size of the benchmark text indexed per pass over the corpus. The index
        uses about eight times this in each Python worker; set it as high as worker memory allows.
    """

    min_match: int = 4
    threshold: float = 0.6
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "min_match must be positive, and threshold above 0 and at most 1"
            )


class Tile(NamedTuple):
    """A run of words shared by an item and a document. Positions are zero-based word indices."""

    item_start: int
    doc_start: int
    length: int


_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64()))),
    }
)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return each (`doc_id`, `item_id`) pair whose `coverage` meets the threshold, with its `tiles`.

    `benchmark` has the columns `item_id` and `text`. Texts are never truncated; null and empty
    texts never match. IDs are passed through and may be null. Duplicate items are deduplicated,
    while duplicate documents are each reported. Ties between equally long matches are broken by
    earliest position in the item, then in the document.
    """
    limit_arrow_batch_size(docs.sparkSession)
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    items = items.distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / config.block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    block_leaks = [
        _find_leaks_in_block(texts, items.where(block_id == i), config)
        for i in range(n_blocks)
    ]
    return reduce(DataFrame.union, block_leaks)


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return a `contaminated` flag and the number of matched items (`n_items`) for each document.

    `item_id`, `coverage` and `tiles` describe the item with the highest coverage, with ties broken
    by smallest ID. A clean document has coverage 0 and a null item. Rows with the same `doc_id`,
    including null, get the same result.
    """
    leaks = find_leaks(docs, benchmark, config)
    best_match = F.min(
        F.struct((-F.col("coverage")).alias("lack"), "item_id", "coverage", "tiles")
    )
    leaks_per_doc = leaks.groupBy(F.col("doc_id").alias("leaky_id")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"), best_match.alias("best")
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("leaky_id"))
    return (docs.select("doc_id").join(leaks_per_doc, join_condition, "left")).select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop the documents that `detect_contamination` would flag, preserving all columns."""
    contaminated_ids = find_leaks(docs, benchmark, config).select("doc_id")
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile two arrays of word hashes: mark the longest unmarked match until none reaches `min_match`."""
    item, doc = item.copy(), doc.copy()
    tiles = []
    n_unmarked = len(item)
    search_length = len(item)
    while n_unmarked >= min_match:
        search_length = max(min_match, min(search_length, n_unmarked))
        matches = _find_maximal_matches(item, doc, search_length)
        if not matches:
            if search_length == min_match:
                break
            search_length //= 2
            continue
        max_length = max(match.length for match in matches)
        for tile in sorted(match for match in matches if match.length == max_length):
            item_span = item[tile.item_start :][:max_length]
            doc_span = doc[tile.doc_start :][:max_length]
            if (item_span == doc_span).all():
                # Use a different sentinel on each side so that marked words never match again.
                item_span[:], doc_span[:] = 1, 2
                tiles.append(tile)
                n_unmarked -= max_length
    return tiles


def _find_maximal_matches(
    item: np.ndarray, doc: np.ndarray, search_length: int
) -> list[Tile]:
    """Return matches of at least `search_length` words that cannot be extended in either direction."""
    item_hashes = _rolling_hashes(item, search_length)
    doc_hashes = _rolling_hashes(doc, search_length)
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for start in np.flatnonzero(np.isin(doc_hashes, item_hashes)).tolist():
        starts_by_hash[int(doc_hashes[start])][
            int(doc[start - 1]) if start else None
        ].append(start)
    matches = []
    for item_start, window_hash in enumerate(item_hashes.tolist()):
        for prev_word, doc_starts in starts_by_hash.get(window_hash, {}).items():
            if item_start and prev_word == int(item[item_start - 1]):
                continue
            for doc_start in doc_starts:
                length = _common_prefix_length(item[item_start:], doc[doc_start:])
                if length >= search_length:
                    matches.append(Tile(item_start, doc_start, length))
    return matches


def _rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each window of `width` words, in O(n) regardless of width."""
    n_windows = max(0, len(words) - width + 1)
    weighted = words * np.cumprod(np.full(len(words), HASH_MULTIPLIER))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted)])
    return (prefix_sums[width:] - prefix_sums[:n_windows]) * np.cumprod(
        np.full(n_windows, _MULTIPLIER_INVERSE)
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = left[:length] != right[:length]
    return int(mismatches.argmax()) if mismatches.any() else length


class _SeedIndex:
    """Word hashes for a block of test items, with an inverted index from seeds to positions."""

    def __init__(self, items: pa.Table, config: TilingConfig):
        words = split_words(items["text"].combine_chunks())
        self.tiling = config
        self.item_ids = items["item_id"].to_pylist()
        self.hashes = words.hashes
        self.bounds = words.bounds
        self.item_at = offsets_to_segment_ids(words.bounds, np.int32)
        seeds = ngram_hashes(words.hashes, config.min_match)
        positions = np.arange(len(seeds))
        positions = positions[
            positions + config.min_match <= words.bounds[self.item_at[positions] + 1]
        ]
        self.places = positions[np.argsort(seeds[positions])]
        self.runs = find_run_offsets(seeds[self.places])
        self.seeds = HashIndex(seeds[self.places[self.runs[:-1]]])

    def leaks(self, doc_ids: pa.Array, texts: pa.Array) -> Iterator[dict]:
        """Tile the candidate pairs and yield those that meet the coverage threshold."""
        words = split_words(texts)
        for doc_idx, item_idx in self._candidates(words):
            item_hashes = self.hashes[self.bounds[item_idx] : self.bounds[item_idx + 1]]
            doc_hashes = words.hashes[words.bounds[doc_idx] : words.bounds[doc_idx + 1]]
            tiles = greedy_string_tiling(item_hashes, doc_hashes, self.tiling.min_match)
            coverage = sum(tile.length for tile in tiles) / len(item_hashes)
            if coverage >= self.tiling.threshold:
                values = (
                    doc_ids[doc_idx].as_py(),
                    self.item_ids[item_idx],
                    coverage,
                    sorted(tiles),
                )
                yield dict(zip(_LEAKS_SCHEMA.names, values))

    def _candidates(self, words: WordBatch) -> Iterator[tuple[int, int]]:
        """Yield (document, item) index pairs whose seed coverage meets the threshold.

        Every tile consists of seeds, so this filter has no false negatives.
        """
        width = self.tiling.min_match
        starts, seeds = self.seeds.find(ngram_hashes(words.hashes, width))
        docs = np.searchsorted(words.bounds, starts, "right") - 1
        pairs, _ = count_unique(
            (docs << 32 | seeds)[starts + width <= words.bounds[docs + 1]]
        )
        docs, seeds = pairs >> 32, pairs & 0xFFFFFFFF
        hit_counts = self.runs[seeds + 1] - self.runs[seeds]
        doc_offsets = find_run_offsets(docs)
        for chunk in chunk_slices(
            segment_sums(hit_counts, doc_offsets), _MAX_SEED_HITS_PER_CHUNK
        ):
            rows = slice(doc_offsets[chunk.start], doc_offsets[chunk.stop])
            positions = self.places[
                concat_ranges(self.runs[seeds[rows]], hit_counts[rows])
            ]
            hits = np.sort(np.repeat(docs[rows], hit_counts[rows]) << 32 | positions)
            doc_idx = hits >> 32
            item_idx = self.item_at[hits & 0xFFFFFFFF]
            pair_offsets = find_run_offsets(doc_idx, item_idx)
            n_covered = segment_sums(
                np.diff(hits, append=hits[-1] + width).clip(max=width), pair_offsets
            )
            doc_idx = doc_idx[pair_offsets[:-1]]
            item_idx = item_idx[pair_offsets[:-1]]
            is_candidate = (
                n_covered / (self.bounds[item_idx + 1] - self.bounds[item_idx])
                >= self.tiling.threshold
            )
            yield from zip(
                doc_idx[is_candidate].tolist(), item_idx[is_candidate].tolist()
            )


def _find_leaks_in_block(
    texts: DataFrame, items: DataFrame, config: TilingConfig
) -> DataFrame:
    index = BroadcastModel(texts.sparkSession, _SeedIndex(items.toArrow(), config))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            leaks = index.value.leaks(batch["doc_id"], batch["text"])
            yield pa.RecordBatch.from_pylist(list(leaks), _LEAKS_SCHEMA)

    leaks = stage_to_scratch(
        texts.mapInArrow(search_partition, from_arrow_schema(_LEAKS_SCHEMA)), "leaks"
    )
    index.release()
    return leaks
