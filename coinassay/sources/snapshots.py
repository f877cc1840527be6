"""The hourly snapshot fact table: a seed, one directory per load, and compacted daily partitions.

Compacted partitions are stored alongside the loads, with a manifest listing the loads merged into
them. The first compaction also merges the seed. Readers skip the seed and loads once they have been
compacted, so no row is read twice.
"""

import json
from collections.abc import Collection, Sequence
from datetime import date, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from coinassay import schemas
from coinassay.functions.times import day_bitmask, day_of, timestamp_literal
from coinassay.schemas import SNAPSHOT_DATE_COL
from coinassay.sources.filesystem import Location
from coinassay.sources.parquet import LOAD_ID_COL, AppendTable, empty_table
from coinassay.sources.parted import PartitionedTable, TableManifest


class SnapshotLayout(NamedTuple):
    """A point-in-time storage layout: the compaction manifest, if any, and uncompacted loads."""

    compacted: TableManifest | None
    loads: dict[str, Location]


class SnapshotTable(AppendTable):
    """Hourly snapshots, partitioned by date so loads and charts can prune most of the history."""

    PARTITIONS = StructType(
        [*AppendTable.PARTITIONS, StructField(SNAPSHOT_DATE_COL, DateType())]
    )

    def __init__(self, folder: Location, seed: Location | None = None):
        super().__init__(folder, schemas.SNAPSHOTS, seed)
        self.compacted = PartitionedTable(
            Location(self.spark, f"{folder.path}_compacted"), SNAPSHOT_DATE_COL
        )
        self._seed_end_note = Location(self.spark, f"{folder.path}_seed_end")

    def layout(self) -> SnapshotLayout:
        """Return the current storage layout."""
        manifest = self.compacted.state()
        compacted_ids = _compacted_load_ids(manifest)
        loads = self.folder.partitions(LOAD_ID_COL).items()
        return SnapshotLayout(
            manifest,
            {load_id: path for load_id, path in loads if load_id not in compacted_ids},
        )

    def live_seed(self) -> Location | None:
        """Return the seed location, or None once the seed has been compacted."""
        return None if self.compacted.state() else self.seed

    def partitions(self) -> dict[tuple[str, ...], Location]:
        """Return active partition directories by (load ID, date). A compaction counts as a load."""
        manifest, loads = self.layout()
        compacted_dirs = self.compacted.locations(manifest) if manifest else {}
        locations = {
            (manifest.parts[day], day): path for day, path in compacted_dirs.items()
        }
        for load_id, load_dir in loads.items():
            locations |= {
                (load_id, day): path
                for day, path in load_dir.partitions(SNAPSHOT_DATE_COL).items()
            }
        return locations

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        return self.read_with_days().drop(SNAPSHOT_DATE_COL)

    def read_with_days(self, layout: SnapshotLayout | None = None) -> DataFrame:
        """Read all rows, including the `snapshot_date` column for partition pruning."""
        return self._rows(layout or self.layout(), with_seed=True)

    def on_days(
        self, layout: SnapshotLayout, days: Collection[str], with_seed: bool = True
    ) -> DataFrame:
        """Read the rows for the given ISO dates (e.g. `2026-04-01`), including `snapshot_date`."""
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
        df = self._rows(layout, with_seed, days)
        return df.filter(
            f"{SNAPSHOT_DATE_COL} IN ({date_literals})" if days else "false"
        )

    def between(self, start: datetime, end: datetime, day_mask: int = -1) -> DataFrame:
        """Read snapshots from `start` to `end` on days whose `day_bitmask` bit is in `day_mask`.

        Other date partitions are pruned, and the seed is skipped if known to end before `start`.
        """
        layout = self.layout()
        date_col = F.col(SNAPSHOT_DATE_COL)
        compacted_days = layout.compacted.parts if layout.compacted else ()
        days = [
            day
            for day in compacted_days
            if start.date() <= date.fromisoformat(day) <= end.date()
        ]
        start_ts = timestamp_literal(start)
        end_ts = timestamp_literal(end)
        date_filter = date_col.between(day_of(start_ts), day_of(end_ts)) & (
            day_bitmask(date_col).bitwiseAND(day_mask) != 0
        )
        df = self._rows(layout, start <= self._seed_end(), days)
        return df.filter(
            date_filter & df["snapshot_timestamp"].between(start_ts, end_ts)
        ).drop(date_col)

    def newest(self) -> DataFrame:
        """Read the latest date partition, plus the seed if it may contain the latest hour."""
        days = {day for _, day in self.partitions()}
        latest_df = self.on_days(
            self.layout(), sorted(days)[-1:], with_seed=False
        ).drop(SNAPSHOT_DATE_COL)
        latest_day = max(map(date.fromisoformat, days), default=date.min)
        if self.live_seed() and latest_day <= self._seed_end().date():
            return latest_df.unionByName(self.seeded())
        return latest_df

    def note_seed_end(self) -> None:
        """Record the seed's max timestamp once, so reads of later hours can skip the seed."""
        if self.seed and not self._seed_end_note.exists():
            (max_timestamp,) = self.seeded().agg(F.max("snapshot_timestamp")).first()
            self._seed_end_note.write_text((max_timestamp or datetime.min).isoformat())

    def stream(self, checkpoint: str | None = None) -> DataFrame:
        """Stream the existing rows and all future appends, reading each row once.

        With a `checkpoint`, a new stream starts from the compacted partitions and saves their
        manifest there. Without one, it reads the seed and all loads, which must still exist.
        """
        manifest = (
            self._state_at_start(Location(self.spark, checkpoint))
            if checkpoint
            else None
        )
        if manifest is None:
            return super().stream()
        uncompacted_df = self._stream_of_loads().filter(
            ~F.col(LOAD_ID_COL).isin(_compacted_load_ids(manifest))
        )
        df = self.compacted.stream(manifest).unionByName(
            uncompacted_df.drop(LOAD_ID_COL)
        )
        return df.drop(SNAPSHOT_DATE_COL)

    def absorb(self, layout: SnapshotLayout, write_ids: Sequence[str]) -> None:
        """Commit the compaction writes, superseding the seed and the loads in `layout`."""
        previous_ids = (
            _compacted_load_ids(layout.compacted)
            & self.folder.partitions(LOAD_ID_COL).keys()
        )
        schema = StructType(
            [field for field in self.stored_schema if field.name != LOAD_ID_COL]
        )
        self.compacted.commit(
            write_ids, schema, {"absorbed": sorted({*previous_ids, *layout.loads})}
        )

    def superseded(self, num_retained: int) -> list[Location]:
        """Return load and compaction directories unused by the latest `num_retained` layouts."""
        manifests = self.compacted.states(num_retained)
        compacted_ids = (
            _compacted_load_ids(manifests[-1])
            if len(manifests) == num_retained
            else set()
        )
        load_dirs = [
            path
            for load_id, path in self.folder.partitions(LOAD_ID_COL).items()
            if load_id in compacted_ids
        ]
        return [*load_dirs, *self.compacted.superseded(num_retained)]

    def _rows(
        self,
        layout: SnapshotLayout,
        with_seed: bool,
        days: Collection[str] | None = None,
    ) -> DataFrame:
        dfs = [self._loads(list(layout.loads.values())).drop(LOAD_ID_COL)]
        if layout.compacted:
            dfs.append(self.compacted.read(layout.compacted, days))
        elif with_seed:
            dfs.append(_with_snapshot_date(self.seeded()))
        return reduce(DataFrame.unionByName, dfs)

    def _seed_end(self) -> datetime:
        seed_end_file = self._seed_end_note
        return (
            datetime.fromisoformat(seed_end_file.read_text())
            if seed_end_file.exists()
            else datetime.max
        )

    def _state_at_start(self, checkpoint: Location) -> TableManifest | None:
        manifest_file = checkpoint / "compacted_at_start.json"
        if not manifest_file.exists():
            manifest_file.write_text(
                json.dumps(None if checkpoint.names() else self.compacted.state())
            )
        fields = json.loads(manifest_file.read_text())
        return TableManifest(*fields) if fields else None

    def _lay_out(self, df: DataFrame) -> DataFrame:
        """Rebalance into a few evenly sized files per day, sorted for single-coin lookups."""
        rebalanced_df = _with_snapshot_date(df).hint("rebalance", SNAPSHOT_DATE_COL)
        return rebalanced_df.sortWithinPartitions(
            SNAPSHOT_DATE_COL, *schemas.SNAPSHOT_KEY
        )


def _compacted_load_ids(manifest: TableManifest | None) -> set[str]:
    return set(manifest.notes["absorbed"]) if manifest else set()


def _with_snapshot_date(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn(SNAPSHOT_DATE_COL, day_of(F.col("snapshot_timestamp")))
