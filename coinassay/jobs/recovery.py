"""Recovery drills: inject a failure between a job's writes, then restart from persisted state."""

from contextlib import suppress

from pyspark.sql import DataFrame

from coinassay.jobs.backfill import backfill_in_batches
from coinassay.jobs.compact import compact
from coinassay.sources.parted import PartitionedTable
from coinassay.sources.snapshots import SnapshotTable
from coinassay.sources.store import Store


class DrillStop(RuntimeError):
    """The failure injected by a recovery drill."""


class _FailingSnapshotTable(SnapshotTable):
    """A snapshot table that raises `DrillStop` after `appends_allowed` appends."""

    def __init__(self, table: SnapshotTable, appends_allowed: int):
        super().__init__(table.folder, table.seed)
        self._appends_left = appends_allowed

    def append(self, df: DataFrame) -> int:
        if self._appends_left == 0:
            raise DrillStop(
                "stopped after the coins were written and before the snapshots"
            )
        self._appends_left -= 1
        return super().append(df)


class _FailingCompaction(PartitionedTable):
    """A table of compacted daily partitions that raises `DrillStop` after its first write."""

    def write(self, df: DataFrame, name: str) -> None:
        super().write(df, name)
        raise DrillStop("stopped after the first days were written")


def simulate_compaction_restart(store: Store) -> None:
    """Fail a compaction after its first write, then restart it using only on-disk state."""
    failing_store = Store(store.spark, store.root.path)
    compacted = failing_store.snapshot_table.compacted
    failing_store.snapshot_table.compacted = _FailingCompaction(
        compacted.folder, compacted.column
    )
    with suppress(DrillStop):
        compact(failing_store)
    compact(Store(store.spark, store.root.path))


def simulate_backfill_restart(
    store: Store, records: DataFrame, n_batches: int = 2, fail_in_batch: int = 2
) -> None:
    """Backfill `records` with a failure injected between a batch's two table writes, then restart.

    The restart uses only the store's on-disk state. The result matches an uninterrupted load,
    except for one failed run in the run log.
    """
    failing_store = Store(store.spark, store.root.path)
    failing_store.snapshot_table = _FailingSnapshotTable(
        failing_store.snapshot_table, fail_in_batch - 1
    )
    with suppress(DrillStop):
        backfill_in_batches(failing_store, records, n_batches)
    backfill_in_batches(Store(store.spark, store.root.path), records, n_batches)
