"""Near-duplicate detection using SimHash fingerprints, joined on Golay-code fuzzy keys.

A join key combines one 16-bit quarter of a fingerprint with a codeword index of the following
23-bit segment, wrapping around. For any three differing bits, some quarter contains none of them
while its segment contains at most two, which fuzzy hashing tolerates. Near-duplicate fingerprints
therefore always share one of their at most 24 keys, and each key has 28 bits of selectivity
compared with 16 for a quarter alone.

Identical fingerprints are collapsed into one node before the join. Hot keys are split into tiles
across tasks, and each task emits only a spanning forest of its verified links, never all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coinassay.llm.arrays import offsets_to_segment_ids, find_run_offsets
from coinassay.llm.golay import INDEX_BITS, SEGMENT_BITS, nearby_indices
from coinassay.llm.tasks import make_text_udf, limit_arrow_batch_size
from coinassay.operators.components import connected_components
from coinassay.operators.skew import replicate_to_triangular_tiles, join_salted
from coinassay.session import get_shuffle_partitions
from coinassay.sources.scratch import stage_to_scratch

MAX_DISTANCE = 3
TILE_ROWS = 2_000

_SEED = 42
_QUARTER_BITS = 16


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes, counting repeats. A text with fewer than
    `shingle_words` words is a single shingle, and a null or blank text has fingerprint 0.
    """
    fingerprint_udf = make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )
    return fingerprint_udf(F.coalesce(text, F.lit("")).cast("binary"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each `doc_id` with its `fingerprint`, row count (`n_rows`) and `component_id`.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    smallest id in the connected component. Null and blank texts are duplicates of each other. Rows
    with the same id count as one document with their minimum fingerprint. Null ids are excluded.
    """
    limit_arrow_batch_size(docs.sparkSession)
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    fingerprints = (
        docs_with_id.select(
            "doc_id", simhash_fingerprint("text", shingle_words).alias("fingerprint")
        )
        .groupBy("doc_id")
        .agg(F.min("fingerprint").alias("fingerprint"), F.count("*").alias("n_rows"))
    )
    return assign_components(
        stage_to_scratch(fingerprints, "fingerprints"), max_distance, tile_rows
    )


def assign_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add `component_id` to a materialized table with one `fingerprint` per `doc_id`."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys find fingerprints that differ in 0 to {MAX_DISTANCE} bits"
        )
    min_doc_id = F.min("doc_id").cast("long").alias("node")
    nodes = stage_to_scratch(
        fingerprints.groupBy("fingerprint").agg(min_doc_id), "nodes"
    )
    keyed_nodes = nodes.mapInArrow(
        _explode_fuzzy_keys, "key int, fingerprint long, node long"
    )
    links = (
        replicate_to_triangular_tiles(keyed_nodes, "key", "fingerprint", tile_rows)
        .repartition(get_shuffle_partitions(fingerprints.sparkSession), "key", "tile")
        .sortWithinPartitions("key", "tile", "side")
        .mapInArrow(
            partial(_verify_candidate_links, max_distance=max_distance),
            "node long, parent long",
        )
    )
    components = nodes.join(
        connected_components(stage_to_scratch(links, "links")), "node", "left"
    ).select("fingerprint", F.coalesce("parent", "node").alias("component_id"))
    joined = join_salted(fingerprints, components, "fingerprint", F.col("doc_id"))
    return joined.select(*fingerprints.columns, "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep only the row with the smallest id in each `near_duplicates` component.

    All columns are preserved. If that id has several rows, the one whose text sorts first is kept.
    Rows with a null id are always kept.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicate_ids = groups.filter(~is_canonical | (F.col("n_rows") > 1)).select(
        "doc_id", is_canonical.alias("first")
    )
    duplicate_ids = stage_to_scratch(duplicate_ids, "surplus")
    unique_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    repeated_ids = duplicate_ids.filter("first")
    if repeated_ids.isEmpty():
        return unique_docs
    tied_docs = docs.join(
        repeated_ids, docs["doc_id"] == repeated_ids["doc_id"], "left_semi"
    )
    first_row = F.min_by(
        F.struct("*"), F.struct("text", F.to_json(F.struct("*")))
    ).alias("row")
    return unique_docs.union(tied_docs.groupBy("doc_id").agg(first_row).select("row.*"))


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all join keys of the fingerprints and, for each key, the index of its fingerprint."""
    keys, row_indices = [], []
    rotated = fingerprints.view(np.uint64)
    for quarter in range(64 // _QUARTER_BITS):
        key_prefixes = (rotated % (1 << _QUARTER_BITS)).astype(
            np.int64
        ) | quarter << _QUARTER_BITS
        rotated = rotated >> _QUARTER_BITS | rotated << 64 - _QUARTER_BITS
        codeword_indices = nearby_indices(rotated % (1 << SEGMENT_BITS))
        row, column = np.nonzero(np.diff(codeword_indices, axis=1, prepend=-1))
        keys.append(key_prefixes[row] << INDEX_BITS | codeword_indices[row, column])
        row_indices.append(row)
    return np.concatenate(keys).astype(np.int32), np.concatenate(row_indices)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view("<i8"))


def _explode_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, row_indices = fuzzy_keys(batch["fingerprint"].to_numpy())
        yield batch.take(row_indices).add_column(0, "key", pa.array(keys))


def _verify_candidate_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in _rebatch_by_tile(batches):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        nodes = batch["node"].to_numpy()
        roots = np.arange(len(nodes))
        for left, right in _iter_candidate_pairs(
            tile_offsets, batch["side"].to_numpy()
        ):
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            roots = _union_sets(roots, left[is_match], right[is_match])
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, roots, nodes)
        has_parent = nodes != min_nodes[roots]
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": min_nodes[roots][has_parent]}
        )


def _iter_candidate_pairs(
    tile_offsets: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays pairing each row with the rest of its tile, or the tile's other side."""
    tile_ids = offsets_to_segment_ids(tile_offsets)
    side_offsets = find_run_offsets(tile_ids, sides)
    left = np.arange(len(sides))
    right = np.where(
        sides == 0, left + 1, side_offsets[offsets_to_segment_ids(side_offsets) + 1]
    )
    while (in_tile := right < tile_offsets[tile_ids[left] + 1]).any():
        left, right = left[in_tile], right[in_tile]
        yield left, right
        right = right + 1


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no tile is split, yielding each batch with its tile offsets."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tile_offsets = find_run_offsets(
            batch["key"].to_numpy(), batch["tile"].to_numpy()
        )[:-1]
        yield batch[: tile_offsets[-1]], tile_offsets
        pending = [batch[tile_offsets[-1] :]]
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each row's union-find root after merging the sets of `left[i]` and `right[i]`."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
