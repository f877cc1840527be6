"""Snapshot table compaction: merge small files from incremental loads into a few files per day."""

import hashlib
import json
import math
from collections import defaultdict
from itertools import accumulate, batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinassay.functions.numbers import array_literal, total
from coinassay.jobs.publish import refresh_published_views
from coinassay.schemas import SNAPSHOT_DATE_COL, SNAPSHOT_KEY
from coinassay.sources.snapshots import SnapshotLayout, SnapshotTable
from coinassay.sources.store import Store

ROWS_PER_FILE = 5_000_000
COMPACTION_STEPS = 3


def compact(
    store: Store, rows_per_file: int = ROWS_PER_FILE, steps: int = COMPACTION_STEPS
) -> list[str]:
    """Rewrite the date partitions with new rows since the last compaction and return their dates.

    The first compaction also copies in any exported history, after which the store no longer reads
    the export. Readers switch to the new files atomically at the end. Partitions are written in up
    to `steps` batches, and a rerun after an interruption reuses completed ones. Nothing is deleted.
    """
    table = store.snapshot_table
    layout = table.layout()
    row_counts, loads_by_day = _find_days_to_compact(table, layout)
    write_ids = []
    for days in batched(sorted(row_counts), max(1, math.ceil(len(row_counts) / steps))):
        files_per_day = {
            day: math.ceil(row_counts[day] / rows_per_file) for day in days
        }
        # The write ID hashes the step's inputs, so a rerun reuses it unless a new load changed them.
        step_key = json.dumps(
            [store.root.qualified(), files_per_day, [loads_by_day[day] for day in days]]
        )
        write_ids.append(hashlib.sha256(step_key.encode()).hexdigest()[:32])
        if not table.compacted.has_write(write_ids[-1]):
            table.compacted.write(
                _repartition_for_output(table.on_days(layout, days), files_per_day),
                write_ids[-1],
            )
    if write_ids or layout.loads:
        table.absorb(layout, write_ids)
        refresh_published_views(store)
    return sorted(row_counts)


def count_files_per_day(snapshots: DataFrame) -> DataFrame:
    """Count the distinct data `files` read for each `day`."""
    files_df = snapshots.select(
        F.col(SNAPSHOT_DATE_COL).alias("day"), F.input_file_name().alias("file")
    )
    return files_df.groupBy("day").agg(F.count_distinct("file").alias("files"))


def compute_control_totals(snapshots: DataFrame) -> DataFrame:
    """Compute the counts and sums per `day` that compaction must preserve."""
    sum_cols = {
        "price_sum": "price_usd",
        "cap_sum": "market_cap",
        "volume_sum": "volume_24h",
    }
    hour_mask = F.call_function("shiftleft", F.lit(1), F.hour("snapshot_timestamp"))
    per_coin_df = snapshots.groupBy(
        F.col(SNAPSHOT_DATE_COL).alias("day"), "coin_id"
    ).agg(
        F.count("*").alias("n_snapshots"),
        F.bit_or(hour_mask).alias("hours"),
        *(total(column).alias(name) for name, column in sum_cols.items()),
    )
    return per_coin_df.groupBy("day").agg(
        F.sum("n_snapshots").alias("n_snapshots"),
        F.count("*").alias("n_coins"),
        F.bit_count(F.bit_or("hours")).cast("long").alias("n_hours"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )


def _find_days_to_compact(
    table: SnapshotTable, layout: SnapshotLayout
) -> tuple[dict[str, int], dict[str, list[str]]]:
    """Return the row count and load names for each day that has uncompacted data."""
    loads_by_day = defaultdict(list)
    for name, load in layout.loads.items():
        for day in load.partitions(SNAPSHOT_DATE_COL):
            loads_by_day[day].append(name)
    df = (
        table.on_days(layout, loads_by_day)
        if layout.compacted
        else table.read_with_days(layout)
    )
    return {
        str(day): n for day, n in df.groupBy(SNAPSHOT_DATE_COL).count().collect()
    }, loads_by_day


def _repartition_for_output(df: DataFrame, files_per_day: dict[str, int]) -> DataFrame:
    """Create one sorted partition per output file, hash-partitioning each day's rows by coin."""
    offsets = array_literal([0, *accumulate(files_per_day.values())], "int")
    day_position = F.array_position(
        array_literal(list(files_per_day), "date"), F.col(SNAPSHOT_DATE_COL)
    )
    partition_id = offsets[day_position - 1] + F.pmod(
        F.hash("coin_id"), offsets[day_position] - offsets[day_position - 1]
    )
    repartitioned_df = df.repartitionById(sum(files_per_day.values()), partition_id)
    return repartitioned_df.sortWithinPartitions(SNAPSHOT_DATE_COL, *SNAPSHOT_KEY)
