"""The market data store: four core tables, two quarantine tables and a log of loaded payloads."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from coinassay import schemas
from coinassay.config import DEFAULT_REGULATED_COINS
from coinassay.sources.filesystem import Location
from coinassay.sources.parquet import AppendTable, VersionedTable, VersionedDirectory
from coinassay.sources.snapshots import SnapshotTable
from coinassay.sources.tables import Tables

_SEED_FILE = "_SEED"


class Store:
    """The writable tables in `root`. All state is on disk, so any process can open the store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        seed_file = self.root / _SEED_FILE
        self._export = (
            _require_export(spark, seed_file.read_text())
            if seed_file.exists()
            else None
        )

        self.coin_table = VersionedTable(
            self.root / "coins", schemas.COINS, self._seed("coins")
        )
        self.snapshot_table = SnapshotTable(
            self.root / "price_snapshots", self._seed("price_snapshots")
        )
        self.label_table = VersionedTable(
            self.root / "coin_classifications",
            schemas.LABELS,
            self._seed("coin_classifications"),
        )
        self.log_table = AppendTable(
            self.root / "run_log", schemas.RUN_LOG, self._seed("run_log")
        )

        quarantine = self.root / "quarantine"
        self.rejected_payloads = AppendTable(
            quarantine / "payloads", schemas.REJECTED_PAYLOADS
        )
        self.dropped_records = AppendTable(
            quarantine / "records", schemas.DROPPED_RECORDS
        )
        self.loaded_payloads = AppendTable(
            self.root / "loaded_payloads", schemas.LOADED_PAYLOADS
        )
        self.summary_folder = self.root / "coin_stats"

    @staticmethod
    def lies_in(folder: Location) -> bool:
        """Return whether `folder` contains a store, as opposed to an export or no data."""
        return (folder / "coins").exists() or (folder / _SEED_FILE).exists()

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing store. A wrong path raises instead of yielding an empty store."""
        if not Location(spark, root).names():
            raise FileNotFoundError(f"There is no store in {root}")
        return cls(spark, root)

    @classmethod
    def from_export(cls, export: Tables, root: str) -> Self:
        """Create a store in `root` seeded from the tables of an export.

        The export is read in place and never modified, so its size does not affect the cost. Its
        path is saved in the store, so later calls to `Store(spark, root)` open both.
        """
        root_dir = Location(export.spark, root)
        if root_dir.names():
            raise FileExistsError(f"A new store needs an empty folder: {root}")
        (root_dir / _SEED_FILE).write_text(
            _require_export(export.spark, export.folder).folder
        )
        return cls(export.spark, root)

    def create_missing_tables(self) -> None:
        """Create any of the four core tables that do not exist yet."""
        for table in (
            self.coin_table,
            self.snapshot_table,
            self.label_table,
            self.log_table,
        ):
            table.create_if_absent()

    def superseded_versions(self, keep: int = 2) -> list[str]:
        """Return the paths of old table versions and compacted loads that can be deleted.

        Data used by a table's latest `keep` versions is excluded, since a running report may still
        read it. Delete a load only after every stream reading from the store has processed it.
        """
        versioned_dirs = (
            self.coin_table.versions,
            self.label_table.versions,
            VersionedDirectory(self.summary_folder),
        )
        tables = (*versioned_dirs, self.snapshot_table)
        return [
            location.path
            for table in tables
            for location in table.superseded(max(1, keep))
        ]

    def coins(self) -> DataFrame:
        """Return one row per coin."""
        return self.coin_table.read()

    def snapshots(self) -> DataFrame:
        """Return at most one row per coin and hour, with the `snapshot_date` partition column."""
        return self.snapshot_table.read_with_days()

    def newest_snapshots(self) -> DataFrame:
        """Return a superset of the latest hour's snapshots, usually the latest date partition."""
        return self.snapshot_table.newest()

    def labels(self) -> DataFrame:
        """Return one row per labelled coin."""
        return self.label_table.read()

    def runs(self) -> DataFrame:
        """Return the ingest run log. A repeated run has one row per execution."""
        return self.log_table.read()

    def _seed(self, table_name: str) -> Location | None:
        return (
            Location(self.spark, self._export.path(table_name))
            if self._export
            else None
        )


class StoreTables(Tables):
    """Adapts a live store to the `Tables` interface for queries that only read its core tables."""

    def __init__(self, store: Store):
        super().__init__(store.spark, store.root.path)
        self.store = store

    def read(self, table_name: str) -> DataFrame:
        """Read one of the four core tables or the built-in list of regulated coins."""
        if table_name == "regulated_coins":
            rows = [(coin_id,) for coin_id in DEFAULT_REGULATED_COINS]
            return self.spark.createDataFrame(rows, schemas.REGULATED_COINS)
        if table_name not in schemas.STORE_TABLES:
            raise ValueError(
                f"A store does not keep {table_name}; run this query on an export."
            )
        readers = (
            self.store.coins,
            self.store.snapshots,
            self.store.labels,
            self.store.runs,
        )
        return dict(zip(schemas.STORE_TABLES, readers))[table_name]()

    def newest_snapshots(self) -> DataFrame:
        """Return a superset of the latest hour's snapshots."""
        return self.store.newest_snapshots()


def _require_export(spark: SparkSession, folder: str) -> Tables:
    """Open the export in `folder`, raising if it is missing or is itself a store.

    Treating a missing export as empty would cause later loads to insert its rows again.
    """
    location = Location(spark, folder)
    if not location.exists():
        raise FileNotFoundError(f"The store's export is missing: {folder}")
    if Store.lies_in(location):
        raise ValueError(f"{folder} is a store itself, not an export.")
    return Tables(spark, location.qualified())
