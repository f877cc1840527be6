"""Find coins whose hourly prices move together, using locality-sensitive hashing (LSH).

A coin's pattern records whether its price went up, down or neither in each hour, and two coins are
compared by the cosine similarity of their patterns. Signatures are built from random hyperplanes
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Only patterns that
match on a full band of signature bits become candidate pairs, whose similarity is then computed
exactly. There are no false positives, and the false negative rate is small and configurable.
"""

import math
import random
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay.functions.numbers import array_literal
from coinassay.functions.times import hour_bitmask, hour_bitmap_index
from coinassay.functions.windows import price_hours_ago
from coinassay.operators.components import connected_components
from coinassay.operators.skew import (
    TILE_ROWS,
    join_tiled,
    join_salted,
    pairs_within_key,
)
from coinassay.session import get_shuffle_partitions
from coinassay.sources.scratch import materialize

MIN_SIMILARITY = 0.8
MIN_MOVES = 100
RECALL = 0.98

# A signature is stored as non-negative longs of 63 bits each.
_BITS_PER_SIGNATURE_PART = 63
_SIGNATURE_PART_COLS = ("part_0", "part_1", "part_2", "part_3")
_SIGNATURE_BITS = _BITS_PER_SIGNATURE_PART * len(_SIGNATURE_PART_COLS)
# Band width grows with the pattern count so that about this many collide in a bucket by chance.
# Comparing two signatures is far cheaper than shuffling one, so smaller buckets would not help.
PATTERNS_PER_BUCKET = 128
_MIN_BAND_BITS = 8
_MIN_BANDS = 48
_BAND_SEED = 1


def mirrored_coins(
    snapshots: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    min_moves: int = MIN_MOVES,
    recall: float = RECALL,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return coin pairs with at least `min_moves` price moves each and at least `min_similarity`.

    `recall` is the probability of finding a pair exactly at the threshold; it is higher for more
    similar pairs. Identical patterns are deduplicated before the search, and coins that share one
    are always reported.
    """
    coins, patterns = _build_coins_and_patterns(snapshots, min_moves)
    similar_pairs = _find_similar_patterns(patterns, min_similarity, recall, tile_rows)
    identical_pairs = patterns.filter(F.col("n_coins") > 1).select(
        "pattern", "pattern", F.lit(1.0)
    )
    return _expand_to_coin_pairs(similar_pairs.union(identical_pairs), coins, tile_rows)


def mirror_groups(
    snapshots: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    min_moves: int = MIN_MOVES,
    recall: float = RECALL,
) -> DataFrame:
    """Assign each coin with enough moves a `group_id`: its connected component of mirrored pairs.

    Edges connect distinct patterns only, so exact duplicates add no edges.
    """
    coins, patterns = _build_coins_and_patterns(snapshots, min_moves)
    edges = _find_similar_patterns(patterns, min_similarity, recall, TILE_ROWS).drop(
        "similarity"
    )
    components = connected_components(edges).toDF("pattern", "parent")
    groups = patterns.join(components, "pattern", "left").select(
        "pattern", F.coalesce("parent", "pattern").alias("group_id")
    )
    members = join_salted(
        coins.select("coin_id", "pattern"), groups, "pattern", F.col("coin_id")
    )
    return members.drop("pattern")


def double_counted_cap(groups: DataFrame, listed: DataFrame) -> DataFrame:
    """Estimate the double-counted market cap for each group from `mirror_groups`.

    The group's largest listed coin is treated as the original, and the positive market caps of the
    others as duplicates of its value. Groups with fewer than two listed coins are omitted. This is
    an estimate because a pair missed by the search may split a group.
    """
    market_cap = F.col("market_cap")
    positive_cap = F.greatest(market_cap, F.lit(0.0))
    return (
        groups.join(listed, "coin_id")
        .groupBy("group_id")
        .agg(
            F.min_by("coin_id", F.struct(-market_cap, "coin_id")).alias("original_id"),
            (F.count("*") - 1).alias("n_mirrors"),
            F.max(market_cap).alias("original_cap"),
            (F.sum(positive_cap) - F.max(positive_cap)).alias("double_counted_cap"),
        )
        .filter(F.col("n_mirrors") > 0)
        .drop("group_id")
    )


def move_patterns(snapshots: DataFrame) -> DataFrame:
    """Encode each coin's hourly `moves` as bitmap words, with a move count and a `pattern` hash."""
    timestamp = F.col("snapshot_timestamp")
    price = F.col("price_usd")
    previous_price = F.col("earlier_price")
    bitmap_words = (
        snapshots.withColumn("earlier_price", price_hours_ago(1))
        .filter(price != previous_price)
        .groupBy("coin_id", hour_bitmap_index(timestamp).alias("word"))
        .agg(
            F.bit_or(hour_bitmask(timestamp)).alias("moved"),
            F.bit_or(
                F.when(price > previous_price, hour_bitmask(timestamp)).otherwise(0)
            ).alias("rose"),
        )
    )
    entry = F.struct("word", F.struct("moved", "rose").alias("hours"))
    coins = bitmap_words.groupBy("coin_id").agg(
        F.sort_array(F.collect_list(entry)).alias("moves"),
        F.sum(F.bit_count("moved")).alias("n_moves"),
    )
    return coins.withColumn("pattern", F.unhex(F.md5(F.to_json("moves"))))


def plan_lsh_bands(
    n_patterns: int, min_similarity: float, recall: float
) -> list[list[int]]:
    """Choose each band's signature bits, using enough bands to reach `recall` at the threshold."""
    band_width = max(_MIN_BAND_BITS, (n_patterns // PATTERNS_PER_BUCKET).bit_length())
    p_bit_match = 1 - _bit_mismatch_probability(min_similarity)
    n_bits = _SIGNATURE_BITS
    # For each count k of matching bits: P(k) and P(a single band matches | k).
    probabilities = [
        (
            math.comb(n_bits, k) * p_bit_match**k * (1 - p_bit_match) ** (n_bits - k),
            math.comb(k, band_width) / math.comb(n_bits, band_width),
        )
        for k in range(n_bits + 1)
    ]
    n_bands = _MIN_BANDS
    while (
        sum(p_k * (1 - p_band_match) ** n_bands for p_k, p_band_match in probabilities)
        > 1 - recall
    ):
        n_bands += n_bands // 10
    rng = random.Random(_BAND_SEED)
    return [rng.sample(range(n_bits), band_width) for _ in range(n_bands)]


def _build_coins_and_patterns(
    snapshots: DataFrame, min_moves: int
) -> tuple[DataFrame, DataFrame]:
    """Return the coins with at least `min_moves` moves and their distinct, LSH-hashed patterns."""
    coins = materialize(move_patterns(snapshots).filter(F.col("n_moves") >= min_moves))
    return coins, materialize(
        coins.groupBy("pattern")
        .agg(
            F.count("*").alias("n_coins"),
            *(F.first(c).alias(c) for c in ("moves", "n_moves"))
        )
        # Patterns are small but CPU-intensive, so prevent AQE from coalescing their partitions.
        .repartition(get_shuffle_partitions(snapshots.sparkSession), "pattern")
        .withColumns(_signature_columns(F.col("moves")))
    )


def _find_similar_patterns(
    patterns: DataFrame, min_similarity: float, recall: float, tile_rows: int
) -> DataFrame:
    candidates = _candidates(patterns, min_similarity, recall, tile_rows)
    return _with_similarity(candidates, patterns).filter(
        F.col("similarity") >= min_similarity
    )


def _bit_mismatch_probability(similarity: float) -> float:
    """Return the probability that a random hyperplane separates two patterns of this similarity."""
    return math.acos(similarity) / math.pi


def _net_agreement(hours: Column, up_bits: Column, other_up_bits: Column) -> Column:
    """Count same-direction moves minus opposite-direction moves within the `hours` bitmask."""
    return F.bit_count(hours) - 2 * F.bit_count(
        hours.bitwiseAND(up_bits.bitwiseXOR(other_up_bits))
    )


def _signature_columns(moves: Column) -> dict[str, Column]:
    """Build the LSH signature: one sign bit per hyperplane, whose +/-1 weights come from a hash."""

    def append_sign_bit(bits: Column, plane: Column) -> Column:
        def accumulate_dot_product(acc: Column, entry: Column) -> Column:
            hours = entry["hours"]
            plane_signs = F.xxhash64(plane, entry["word"])
            return acc + _net_agreement(hours["moved"], hours["rose"], plane_signs)

        is_positive = F.reduce(moves, F.lit(0), accumulate_dot_product) > 0
        return F.shiftleft(bits, 1).bitwiseOR(is_positive.cast("long"))

    def build_part(index: int) -> Column:
        planes = F.sequence(
            F.lit(index * _BITS_PER_SIGNATURE_PART + 1),
            F.lit((index + 1) * _BITS_PER_SIGNATURE_PART),
        )
        return F.reduce(planes, F.lit(0).cast("long"), append_sign_bit)

    return {name: build_part(index) for index, name in enumerate(_SIGNATURE_PART_COLS)}


def _candidates(
    patterns: DataFrame, min_similarity: float, recall: float, tile_rows: int
) -> DataFrame:
    """Return pattern pairs that share an LSH bucket and pass a signature Hamming distance filter."""
    bands = plan_lsh_bands(patterns.count(), min_similarity, recall)
    band = F.col("band")

    def apply_band_mask(index: int) -> Column:
        masks = [
            sum(
                1 << bit % _BITS_PER_SIGNATURE_PART
                for bit in bits
                if bit // _BITS_PER_SIGNATURE_PART == index
            )
            for bits in bands
        ]
        return F.col(_SIGNATURE_PART_COLS[index]).bitwiseAND(
            array_literal(masks, "long")[band]
        )

    pattern_bands = patterns.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(len(bands) - 1)))
    )
    bucket = F.xxhash64(
        band, *map(apply_band_mask, range(len(_SIGNATURE_PART_COLS)))
    ).alias("bucket")
    bucket_members = pattern_bands.select(bucket, "pattern", *_SIGNATURE_PART_COLS)
    pairs = pairs_within_key(bucket_members, "bucket", "pattern", tile_rows)
    hamming_distance = reduce(
        add,
        (
            F.bit_count(F.col("a")[part].bitwiseXOR(F.col("b")[part]))
            for part in _SIGNATURE_PART_COLS
        ),
    )
    # Allow five standard deviations above the expected distance of a pair at the threshold.
    p_mismatch = _bit_mismatch_probability(min_similarity)
    max_distance = _SIGNATURE_BITS * p_mismatch + 5 * math.sqrt(
        _SIGNATURE_BITS * p_mismatch * (1 - p_mismatch)
    )
    pattern_cols = "a.pattern", "b.pattern"
    return (
        pairs.filter(hamming_distance <= max_distance)
        .select(
            F.least(*pattern_cols).alias("pattern_a"),
            F.greatest(*pattern_cols).alias("pattern_b"),
        )
        .distinct()
    )


def _with_similarity(pairs: DataFrame, patterns: DataFrame) -> DataFrame:
    move_maps = patterns.select("pattern", F.map_from_entries("moves"), "n_moves")

    def word_dot_product(_: Column, a: Column, b: Column) -> Column:
        both_moved = a["moved"].bitwiseAND(b["moved"])
        return F.coalesce(_net_agreement(both_moved, a["rose"], b["rose"]), F.lit(0))

    dot_products = F.map_values(F.map_zip_with("moves_a", "moves_b", word_dot_product))
    similarity = F.reduce(dot_products, F.lit(0), add) / F.sqrt(
        F.col("n_a") * F.col("n_b")
    )
    return (
        pairs.join(move_maps.toDF("pattern_a", "moves_a", "n_a"), "pattern_a")
        .join(move_maps.toDF("pattern_b", "moves_b", "n_b"), "pattern_b")
        .select("pattern_a", "pattern_b", similarity.alias("similarity"))
    )


def _expand_to_coin_pairs(
    pattern_pairs: DataFrame, coins: DataFrame, tile_rows: int
) -> DataFrame:
    """Expand each pattern pair into all pairs of coins that have those patterns."""
    pattern_coins = coins.select("pattern", "coin_id")
    left_df = materialize(
        pattern_pairs.join(pattern_coins.toDF("pattern_a", "one"), "pattern_a")
    )
    is_unique_pair = (F.col("pattern_a") != F.col("pattern_b")) | (
        F.col("one") < F.col("other")
    )
    return (
        join_tiled(
            left_df, pattern_coins.toDF("pattern_b", "other"), "pattern_b", tile_rows
        )
        .filter(is_unique_pair)
        .select(
            F.least("one", "other").alias("coin_a"),
            F.greatest("one", "other").alias("coin_b"),
            "similarity",
        )
    )
