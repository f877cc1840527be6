"""Folds and bounded samples for model training. Both depend only on ids, not on partitioning."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay.llm.tasks import sanitize_utf8
from coinassay.sources.scratch import stage_to_scratch


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false if null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % num_folds == fold, F.lit(False))


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, preferring 1. Other values and null ids are dropped."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).cast("long").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )


def sample_rows(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample up to `max_rows` rows deterministically, ordered by a seeded hash of `doc_id`.

    Rows are counted and pre-filtered so that only a small multiple of `max_rows` reaches the sort.
    """
    id_hash = F.xxhash64("doc_id", F.lit(seed))
    fraction = (4 * max_rows + 100) / max(1, df.count())
    return (
        df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )


def sample_texts(docs: DataFrame, sampled_rows: DataFrame, max_bytes: int) -> DataFrame:
    """Join the output of `sample_rows` to its full `text` and stage up to `max_bytes` of text.

    Texts are deduplicated. Documents are taken in order of the `turn` hash column until the next
    would exceed `max_bytes`. Any document larger than a tenth of that limit is skipped.
    """
    extra_cols = [column for column in sampled_rows.columns if column != "doc_id"]
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_rows), "doc_id")
    distinct_texts = texts.select(
        sanitize_utf8("text").alias("text"), *extra_cols
    ).distinct()
    candidates = distinct_texts.withColumns(
        {"turn": F.xxhash64("text", *extra_cols), "size": F.octet_length("text") + 1}
    )
    sample = stage_to_scratch(
        candidates.filter(F.col("size") <= max_bytes // 10), "sample"
    )
    sizes = sample.select("turn", "size").toArrow().sort_by("turn")
    selected_hashes = sizes["turn"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    return sample.filter(
        F.col("turn") <= int(selected_hashes[-1])
        if len(selected_hashes)
        else F.lit(False)
    )
