"""Approximate nearest neighbour search using multiprobe cross-polytope LSH.

Each hash rotates a unit vector with three rounds of random sign flips and fast Hadamard transforms,
then returns the nearest signed axis. A bucket key concatenates as many hashes as the row count
requires. Each query probes its most likely buckets in every table, and the candidates are ranked by
exact cosine similarity (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Adjacent buckets are grouped into cells, and candidates and queries are cogrouped by cell in a
shuffle, so neither side is broadcast. Skewed cells are split into tiles. The required probe count
depends on the data, so it is tuned first against brute-force results for a bounded query sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinassay.llm.arrays import (
    to_list_array,
    to_matrix,
    offsets_to_segment_ids,
    chunk_slices,
    concat_ranges,
    find_run_offsets,
)
from coinassay.llm.polytopes import CrossPolytopeLSH
from coinassay.llm.tasks import BroadcastModel
from coinassay.session import get_shuffle_partitions
from coinassay.sources.scratch import stage_to_scratch

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_MAX_ELEMENTS_PER_CHUNK = 1 << 20

# Queries are replicated to every cell they probe, which is only worthwhile from about this cell size.
_MIN_CELL_ROWS = 1_000


@dataclass(frozen=True)
class SearchConfig:
    """Index size and target recall.

    tables: number of hash tables. Each shuffles every vector once; fewer tables need more probes.
    bucket_rows: approximate number of rows per bucket.
    tile_rows: target maximum number of candidates, and of queries, from one cell per task.
    recall: fraction of the query sample's true neighbours that the probed buckets must contain.
    sample_queries: maximum number of queries in that sample.
    probes: number of buckets each query probes per table; tuned automatically if None.
    """

    tables: int = 3
    bucket_rows: int = 16
    tile_rows: int = 32_768
    recall: float = 0.96
    sample_queries: int = 256
    probes: int | None = None
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank` (1-based), `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding` columns. The score is the cosine similarity in double
    precision, ties are broken by the smaller ID, and a query never matches its own ID. Rows are
    dropped if the ID or vector is null, or if the vector is zero, contains a null or non-finite
    value, or differs from the most common dimension. Rows with the same ID are deduplicated by
    keeping the lexicographically smallest vector.
    """
    candidates_df = _select_candidates(vectors, k)
    dimension_counts_df = candidates_df.groupBy(
        F.size("vector").alias("length")
    ).count()
    dimension, num_rows = dimension_counts_df.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    matches_dimension = F.size("vector") == dimension
    candidates_df, queries_df = candidates_df.filter(
        matches_dimension
    ), stage_to_scratch(
        _deduplicate_by_id(_filter_valid_vectors(queries)).filter(matches_dimension),
        "queries",
    )

    bits = math.ceil(math.log2(max(1, num_rows / search.bucket_rows)))
    hashes = CrossPolytopeLSH(dimension, search.tables, bits, search.seed)
    probes = search.probes or _tune_probe_count(
        candidates_df, queries_df, hashes, k, search
    )
    num_partitions = get_shuffle_partitions(vectors.sparkSession)
    cells_for_parallelism = min(
        4 * num_partitions / search.tables, num_rows / _MIN_CELL_ROWS
    )
    num_cells = max(1, 2 * num_rows / search.tile_rows, cells_for_parallelism)
    shift = max(0, hashes.bits - math.ceil(math.log2(num_cells)))

    def assign_cells(df: DataFrame, num_probes: int) -> DataFrame:
        schema = f"id long, vector {dict(df.dtypes)['vector']}, cell long, buckets array<long>"
        return df.mapInArrow(
            partial(_generate_probes, hashes=hashes, probes=num_probes, shift=shift),
            schema,
        )

    def rank_tile(candidate_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return _rank_tile(candidate_table, query_table, dimension, k)

    grouped_candidates, grouped_queries = (
        df.repartition(num_partitions, "cell", "tile").groupBy("cell", "tile")
        for df in _assign_tiles(
            assign_cells(candidates_df, 1),
            assign_cells(queries_df, probes),
            search.tile_rows,
        )
    )
    return _rank_top_k(
        grouped_candidates.cogroup(grouped_queries).applyInArrow(
            rank_tile, _MATCH_SCHEMA
        ),
        k,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(F.col("vec_id").cast("long"), "embedding").toDF(
        "id", "vector"
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.min("vector").alias("vector"))


def _select_candidates(vectors: DataFrame, k: int) -> DataFrame:
    """Stage the rows that could be among any query's `k` nearest neighbours.

    Duplicate vectors tie, so only their `k` smallest IDs can qualify, plus one in case the query is
    among them. Vectors are shuffled only if counts by ID or vector hash show that it is necessary.
    """
    candidates_df = stage_to_scratch(_filter_valid_vectors(vectors), "vectors")
    if _any_count_exceeds(candidates_df, F.col("id"), 1):
        candidates_df = stage_to_scratch(_deduplicate_by_id(candidates_df), "vectors")
    if _any_count_exceeds(candidates_df, F.xxhash64("vector"), k + 1):
        duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
        capped_df = candidates_df.withColumn("copy", duplicate_rank).filter(
            F.col("copy") <= k + 1
        )
        candidates_df = stage_to_scratch(capped_df.drop("copy"), "vectors")
    return candidates_df


def _any_count_exceeds(df: DataFrame, key: Column, max_count: int) -> bool:
    return not df.groupBy(key).count().filter(F.col("count") > max_count).isEmpty()


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` distinct matches. A pair has the same score in every hash table."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = matches_df.select(
        "query_id", F.dense_rank().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k).distinct()


def _assign_tiles(
    candidates_df: DataFrame, queries_df: DataFrame, tile_rows: int
) -> list[DataFrame]:
    """Salt both sides with a `tile` so each candidate-query pair in a cell shares exactly one tile."""
    combined_df = candidates_df.select("cell", F.lit(True).alias("held")).union(
        queries_df.select("cell", F.lit(False))
    )
    grid_sizes_df = combined_df.groupBy("cell").agg(
        F.ceil(F.count_if("held") / tile_rows).alias("height"),
        F.ceil(F.count_if(~F.col("held")) / tile_rows).alias("width"),
    )
    skewed_cells_df = stage_to_scratch(
        grid_sizes_df.filter(F.col("height") * F.col("width") > 1), "crowded-cells"
    )
    height = F.coalesce("height", F.lit(1))
    width = F.coalesce("width", F.lit(1))
    grid_row = F.pmod(F.xxhash64("id"), height)
    grid_col = F.pmod(F.xxhash64("id"), width)
    candidate_tiles = F.sequence(grid_row * width, grid_row * width + width - 1)
    query_tiles = F.sequence(grid_col, height * width - 1, width)
    return [
        df.join(skewed_cells_df, "cell", "left").select(
            *df.columns, F.explode(tiles).alias("tile")
        )
        for df, tiles in ((candidates_df, candidate_tiles), (queries_df, query_tiles))
    ]


class _VectorBatch:
    """IDs and double-precision vectors, scaled by powers of two to avoid overflow when squaring."""

    def __init__(self, batch: pa.Table | pa.RecordBatch, dimension: int):
        values = to_matrix(batch["vector"], dimension).astype(np.float64)
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        self.ids = batch["id"].to_numpy()
        self.values = np.ldexp(values, -exponents)
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))

    def units(self) -> np.ndarray:
        """Return the vectors normalized to unit length."""
        return self.values / self.norms[:, None]


def _generate_probes(
    batches: Iterator[pa.RecordBatch], hashes: CrossPolytopeLSH, probes: int, shift: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per vector and probed cell, listing the buckets to probe in that cell."""
    chunk_size = max(1, _MAX_ELEMENTS_PER_CHUNK // (probes * hashes.dimension))
    for batch in batches:
        for chunk in (
            batch[start : start + chunk_size]
            for start in range(0, len(batch), chunk_size)
        ):
            unit_vectors = _VectorBatch(chunk, hashes.dimension).units()
            for table_idx in range(hashes.tables):
                buckets = np.sort(hashes.probe(unit_vectors, table_idx, probes), axis=1)
                row_idx = np.arange(buckets.size) // buckets.shape[1]
                buckets = buckets.ravel()
                cell_offsets = find_run_offsets(row_idx, buckets >> shift)
                columns = chunk.take(row_idx[cell_offsets[:-1]]).columns
                columns += [
                    buckets[cell_offsets[:-1]] >> shift,
                    to_list_array(buckets, cell_offsets),
                ]
                yield pa.record_batch(columns, ["id", "vector", "cell", "buckets"])


def _rank_tile(
    candidate_table: pa.Table, query_table: pa.Table, dimension: int, k: int
) -> pa.Table:
    candidates = _VectorBatch(candidate_table, dimension)
    queries = _VectorBatch(query_table, dimension)
    candidate_buckets = to_matrix(candidate_table["buckets"], 1).ravel()
    sort_idx = np.argsort(candidate_buckets)
    probe_lists = query_table["buckets"].combine_chunks()
    query_idx = probe_lists.value_parent_indices().to_numpy()
    probed_buckets = probe_lists.flatten().to_numpy()
    starts = np.searchsorted(candidate_buckets[sort_idx], probed_buckets)
    sizes = (
        np.searchsorted(candidate_buckets[sort_idx], probed_buckets, "right") - starts
    )
    match_batches = [
        _select_top_k_pairs(
            queries,
            np.repeat(query_idx[chunk], sizes[chunk]),
            candidates,
            sort_idx[concat_ranges(starts[chunk], sizes[chunk])],
            k,
        )
        for chunk in [
            slice(0),
            *chunk_slices(sizes, _MAX_ELEMENTS_PER_CHUNK // dimension),
        ]
    ]
    return pa.Table.from_batches(match_batches)


def _select_top_k_pairs(
    queries: _VectorBatch,
    query_idx: np.ndarray,
    candidates: _VectorBatch,
    candidate_idx: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top `k` (`query_idx[i]`, `candidate_idx[i]`) pairs by exact cosine similarity."""
    not_self_match = queries.ids[query_idx] != candidates.ids[candidate_idx]
    query_idx = query_idx[not_self_match]
    candidate_idx = candidate_idx[not_self_match]
    products = queries.values.take(query_idx, axis=0)
    products *= candidates.values.take(candidate_idx, axis=0)
    scores = products.sum(axis=1) / (
        queries.norms[query_idx] * candidates.norms[candidate_idx]
    )
    sort_idx = np.lexsort((candidates.ids[candidate_idx], -scores, query_idx))
    query_offsets = find_run_offsets(query_idx[sort_idx])
    top_idx = sort_idx[
        np.arange(len(sort_idx)) - query_offsets[offsets_to_segment_ids(query_offsets)]
        < k
    ]
    columns = [
        queries.ids[query_idx[top_idx]],
        candidates.ids[candidate_idx[top_idx]],
        scores[top_idx],
    ]
    return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _tune_probe_count(
    candidates_df: DataFrame,
    queries_df: DataFrame,
    hashes: CrossPolytopeLSH,
    k: int,
    search: SearchConfig,
) -> int:
    """Return the smallest probe count that reaches the target recall on a sample of the queries."""
    sample_df = queries_df.orderBy(F.xxhash64("id"), "id").limit(search.sample_queries)
    sample = _VectorBatch(sample_df.toArrow().sort_by("id"), hashes.dimension)
    exact_search = partial(
        _brute_force_search,
        sample=BroadcastModel(candidates_df.sparkSession, sample),
        k=k,
    )
    ground_truth_df = _rank_top_k(
        candidates_df.mapInArrow(exact_search, _MATCH_SCHEMA), k
    ).select("query_id", "vec_id")
    true_pairs = candidates_df.join(
        F.broadcast(ground_truth_df), F.col("id") == F.col("vec_id")
    ).toArrow()
    if not len(true_pairs):
        return 1

    required_hits = math.ceil(search.recall * len(true_pairs))
    query_idx = np.searchsorted(sample.ids, true_pairs["query_id"].to_numpy())
    neighbours = _VectorBatch(true_pairs, hashes.dimension).units()
    probes = 4
    min_probes = np.full(len(true_pairs), np.inf)
    while np.isfinite(min_probes).sum() < required_hits:
        probes *= 4
        for table_idx in range(hashes.tables):
            probed_buckets = hashes.probe(sample.units(), table_idx, probes)
            pair_idx, probe_idx = np.nonzero(
                probed_buckets[query_idx] == hashes.probe(neighbours, table_idx, 1)
            )
            min_probes[pair_idx] = np.minimum(min_probes[pair_idx], probe_idx + 1)
    return int(np.sort(min_probes)[required_hits - 1])


def _brute_force_search(
    batches: Iterator[pa.RecordBatch], sample: BroadcastModel, k: int
) -> Iterator[pa.RecordBatch]:
    queries = sample.value
    for batch in batches:
        candidates = _VectorBatch(batch, queries.values.shape[1])
        shortlist_size = min(k + 1, len(batch))
        scores = queries.units() @ candidates.units().T
        candidate_idx = np.argpartition(-scores, shortlist_size - 1, axis=1)[
            :, :shortlist_size
        ].ravel()
        yield _select_top_k_pairs(
            queries,
            np.arange(len(candidate_idx)) // shortlist_size,
            candidates,
            candidate_idx,
            k,
        )
