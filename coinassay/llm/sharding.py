"""Assign documents to shards by weighted hashing over a tree of regions, racks and shards.

Each level uses CRUSH straw selection: every child is scored by hashing the document id with the
child's name and scaling by its weight, and the highest score wins (after Weil et al., "CRUSH:
Controlled, Scalable, Decentralized Placement of Replicated Data", 2006). Scores are independent
across children, so reweighting only moves documents into or out of a subtree whose weight changed.

Only built-in Spark functions are used, and choosing a shard requires no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from hashlib import blake2b
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinassay.functions.numbers import array_literal
from coinassay.session import get_shuffle_partitions
from coinassay.sources.scratch import stage_to_scratch

_RANGES_PER_PARTITION = 16
_SMALL_RANGE_SIZE = 1_000


class Shard(NamedTuple):
    """A leaf of the shard tree. It receives documents in proportion to its weight."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_shard_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order.

    Adding a shard in a new region only moves documents to that shard. Adding one to an existing
    region also raises the region's weight, so its other shards gain some documents while losing
    others to the new shard.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def shard_for_id(doc_id: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for an id. Null ids are assigned like any other id."""
    numbers = [shard.number for shard in tree]
    weights = [shard.weight for shard in tree]
    if (
        len(set(numbers)) < len(numbers)
        or not 0 < sum(weights) < math.inf
        or min(weights) < 0
    ):
        raise ValueError(
            "Shards need different numbers and finite weights, some of them positive"
        )
    node_index, paths = F.lit(0), [()]
    for depth in (1, 2, 3):
        weight_by_path = defaultdict(float)
        for shard in tree:
            weight_by_path[shard[:depth]] += shard.weight
        level = {
            path: weight
            for path, weight in sorted(weight_by_path.items())
            if weight > 0
        }
        node_index, paths = _straw_select_child(
            doc_id.cast("long"), node_index, paths, level
        ), list(level)
    return array_literal([path[-1] for path in paths], "int")[node_index]


def assign_shards(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Add `shard` and `slot`, the row's 0-based position within its shard in pseudo-random order.

    Existing columns with these names are replaced. The shard depends only on `doc_id`, never on the
    text. Rows with the same id, or a null id, go to one shard and get distinct slots, ordered by
    the hash of their other values.

    Each shard is split into hash ranges (the `stretch` column), each numbered by one task, and only
    the range sizes are broadcast. The number of ranges scales with the shuffle partitions, not the
    row count. Rows are ordered by id hash, so counting reads no other column. If a skewed id would
    make a range larger than one task's share of the rows, the whole-row hash is used instead.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    ranges_per_shard = _RANGES_PER_PARTITION * num_partitions / max(1, len(tree))
    range_bits = max(1, math.ceil(math.log2(ranges_per_shard)))
    rows = docs.select(F.struct("*").alias("row"))
    row = F.col("row")
    shard = shard_for_id(row["doc_id"], tree).alias("shard")
    row_hash = F.xxhash64(
        *(row[name] for name, dtype in docs.dtypes if "map<" not in dtype)
    )

    def get_range_keys(sort_key: Column) -> list[Column]:
        return [shard, F.shiftright(sort_key, 64 - range_bits).alias("stretch")]

    sort_key = F.xxhash64(row["doc_id"].cast("long"))
    range_sizes = stage_to_scratch(
        rows.groupBy(*get_range_keys(sort_key)).count(), "stretches"
    )
    max_range_size, total_rows = range_sizes.agg(F.max("count"), F.sum("count")).first()
    if total_rows and max_range_size > max(
        _SMALL_RANGE_SIZE, total_rows / num_partitions
    ):
        sort_key = row_hash
        range_sizes = rows.groupBy(*get_range_keys(sort_key)).count()

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("stretch"))
    range_offsets = range_sizes.withColumn(
        "first", running_count - F.col("count")
    ).drop("count")
    row_number = F.row_number().over(
        Window.partitionBy("shard", "stretch").orderBy("turn", row_hash)
    )
    keyed_rows = rows.select("row", sort_key.alias("turn"), *get_range_keys(sort_key))
    # An inner join would make Spark evaluate the shard expression again to null-check the join keys.
    numbered_rows = keyed_rows.withColumn("serial", row_number).join(
        F.broadcast(range_offsets), ["shard", "stretch"], "left"
    )
    passthrough_cols = [
        row[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered_rows.select(
        *passthrough_cols, "shard", (F.col("first") + F.col("serial") - 1).alias("slot")
    )


def write_shards(docs: DataFrame, tree: Sequence[Shard], folder: str) -> None:
    """Write the output of `assign_shards` to a new `folder` as Parquet, partitioned by `shard`."""
    assign_shards(docs, tree).write.parquet(folder, partitionBy="shard")


def _straw_select_child(
    doc_id: Column,
    parent_index: Column,
    parent_paths: list[tuple],
    level: dict[tuple, float],
) -> Column:
    """Map a node's index in `parent_paths` to the index of its highest-scoring child in `level`."""
    children_by_parent = defaultdict(list)
    for index, path in enumerate(level):
        children_by_parent[path[:-1]].append(index)
    name_hashes = array_literal([_name_hash(path) for path in level], "long")
    weights = array_literal(list(level.values()), "double")

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(doc_id, name_hashes[child]), 11) + 1
        ) / float(1 << 53)
        return F.struct(F.ln(uniform) / weights[child], child.alias("child"))

    candidates = array_literal(
        [children_by_parent[path] for path in parent_paths], "array<int>"
    )[parent_index]
    return F.array_max(F.transform(candidates, score_child))["child"]


def _name_hash(path: tuple) -> int:
    digest = blake2b("/".join(map(str, path)).encode(), digest_size=8).digest()
    return int.from_bytes(digest, signed=True)
