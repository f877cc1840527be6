"""Test weighted hash tree sharding: reference assignments, load balance and rebalancing."""

import math
import zlib
from collections import Counter, defaultdict
from hashlib import blake2b

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coinassay.llm.queries import read_table, shard_assignments
from coinassay.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_shard_tree,
    shard_for_id,
    write_shards,
)
from tests.compare import find_plan_lines
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents

SHARD_TREE = [
    Shard("east", "a", 0, 1),
    Shard("east", "a", 1, 3),
    Shard("east", "b", 2, 2),
    Shard("west", "a", 7, 1),
    Shard("west", "c", 4, 1),
    Shard("west", "c", 5, 0),
    Shard("south", "d", 6, 2),
]
NUM_ROWS = 40_000


def get_shard_assignments(spark, tree: list[Shard]) -> np.ndarray:
    assigned_df = spark.range(NUM_ROWS).withColumn(
        "shard", shard_for_id(F.col("id"), tree)
    )
    return assigned_df.toArrow().sort_by("id")["shard"].to_numpy()


def reference_shard(doc_id: int, tree: list[Shard]) -> int:
    seed = xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)

    def compute_rendezvous_score(path: tuple) -> float:
        path_hash = blake2b("/".join(map(str, path)).encode(), digest_size=8).digest()
        weight = sum(shard.weight for shard in tree if shard[: len(path)] == path)
        uniform = ((xxh64_intdigest(path_hash[::-1], seed) >> 11) + 1) / 2**53
        return math.log(uniform) / weight if weight else -math.inf

    path = ()
    for depth in range(3):
        path = max(
            {shard[: depth + 1] for shard in tree if shard[:depth] == path},
            key=compute_rendezvous_score,
        )
    return path[-1]


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assignments_match_reference_and_are_proportional_to_weight(spark):
    shards = get_shard_assignments(spark, SHARD_TREE)
    assert shards[:500].tolist() == [
        reference_shard(doc_id, SHARD_TREE) for doc_id in range(500)
    ]
    assert (get_shard_assignments(spark, SHARD_TREE[::-1]) == shards).all()
    for shard in SHARD_TREE:
        assert (shards == shard.number).mean() == pytest.approx(
            shard.weight / 10, abs=0.01
        )


def test_reweighting_within_rack_moves_documents_only_within_that_rack(spark):
    before = get_shard_assignments(spark, SHARD_TREE)
    after = get_shard_assignments(
        spark,
        [
            SHARD_TREE[0]._replace(weight=3),
            SHARD_TREE[1]._replace(weight=1),
            *SHARD_TREE[2:],
        ],
    )
    assert set(zip(before[before != after], after[before != after])) == {(1, 0)}


def test_increasing_shard_weight_moves_documents_only_to_its_region(spark):
    before = get_shard_assignments(spark, SHARD_TREE)
    after = get_shard_assignments(
        spark, [*SHARD_TREE[:4], SHARD_TREE[4]._replace(weight=4), *SHARD_TREE[5:]]
    )
    assert set(after[before != after]) == {7, 4}
    assert (after[before == 4] == 4).all()


def test_adding_shard_moves_only_its_share_of_rows(spark):
    before = get_shard_assignments(spark, build_uniform_shard_tree(8))
    after = get_shard_assignments(spark, build_uniform_shard_tree(9))
    assert set(after[before != after]) == {8}
    assert np.bincount(after) / NUM_ROWS == pytest.approx([1 / 9] * 9, abs=0.01)


def test_rows_are_evenly_distributed_across_1000_shards(spark):
    sizes = np.bincount(
        get_shard_assignments(spark, build_uniform_shard_tree(1_000, 10, 10))
    )
    assert len(sizes) == 1_000
    assert sizes.std() == pytest.approx(math.sqrt(NUM_ROWS / 1_000), rel=0.1)


def test_slot_assignment_spreads_skewed_id_across_partitions(spark, many_partitions):
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id")
    docs = spark.range(NUM_ROWS).select(
        doc_id, F.col("id").cast("string").alias("text")
    )
    rows = (
        assign_shards(docs, build_uniform_shard_tree(8))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    null_id_rows = [row for row in rows if row.doc_id is None]
    assert len(rows) == NUM_ROWS and len({row.shard for row in null_id_rows}) == 1
    assert (
        max(Counter(row.task for row in null_id_rows).values()) < len(null_id_rows) / 2
    )
    assert_contiguous_slots(rows)


def test_handles_edge_case_rows_and_empty_tables(spark, odd, tmp_path):
    conflicting_df = odd.withColumnsRenamed({"score": "Shard", "label": "slot"})
    write_shards(conflicting_df, build_uniform_shard_tree(2), str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row[:5] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert {row.turn for row in rows} == {"mine"} and "Shard" not in rows[0].asDict()
    assert len({row.shard for row in rows if row.doc_id == 6}) == 1
    assert_contiguous_slots(rows)
    assert (
        assign_shards(make_documents(spark, []), build_uniform_shard_tree(1)).count()
        == 0
    )


@pytest.mark.parametrize(
    "tree",
    [[], SHARD_TREE[5:6], SHARD_TREE[:1] * 2, [SHARD_TREE[1], Shard("x", "y", 9, -1)]],
)
def test_rejects_invalid_shard_tree(spark, tree):
    with pytest.raises(ValueError, match="Shards need"):
        assign_shards(make_documents(spark, []), tree)


def test_query_matches_reference_without_python_udfs(
    spark, sample_dir, many_partitions
):
    assigned_df = shard_assignments(spark, sample_dir)
    assert sorted(
        "text" in line for line in find_plan_lines(assigned_df, "ReadSchema")
    ) == [False, True]
    rows = assigned_df.collect()
    docs = read_table(spark, sample_dir, "documents").collect()
    assert sorted(row[:5] + row[6:] for row in rows) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        + (
            reference_shard(doc_id, build_uniform_shard_tree(8)),
            reference_shard(doc_id, build_uniform_shard_tree(9)),
        )
        for doc_id, text, *_ in sorted(docs)
    ]
    assert_contiguous_slots(rows)
    plan = assigned_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "SinglePartition")
    )
