"""Read-only access to a directory that stores each table as `<name>.parquet`."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from coinassay import schemas

_SCHEMAS = schemas.STORE_TABLES | schemas.INPUT_TABLES


class MarketData(Protocol):
    """The read interface used by reports, implemented by `Tables` and the writable `Store`."""

    spark: SparkSession

    def coins(self) -> DataFrame:
        """Return one row per coin."""

    def snapshots(self) -> DataFrame:
        """Return at most one row per coin and hour."""

    def newest_snapshots(self) -> DataFrame:
        """Return a superset of the latest hour's snapshots, pruned as far as the layout allows."""

    def labels(self) -> DataFrame:
        """Return one row per labelled coin."""

    def runs(self) -> DataFrame:
        """Return the ingest run log."""


class Tables:
    """An export of the store and its feed, always read with the declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the table's path, which may be a single Parquet file or a directory."""
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.schema(_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def coins(self) -> DataFrame:
        """Return one row per coin."""
        return self.read("coins")

    def snapshots(self) -> DataFrame:
        """Return at most one row per coin and hour."""
        return self.read("price_snapshots")

    def newest_snapshots(self) -> DataFrame:
        """Return all snapshots, since an export has no metadata for locating the latest hour."""
        return self.snapshots()

    def labels(self) -> DataFrame:
        """Return one row per labelled coin."""
        return self.read("coin_classifications")

    def runs(self) -> DataFrame:
        """Return the ingest run log."""
        return self.read("run_log")

    def regulated(self) -> DataFrame:
        """Return the IDs of coins that a regulator has classified as commodities."""
        return self.read("regulated_coins")

    def records(self) -> DataFrame:
        """Return parsed, unvalidated listing records that are pending load."""
        return self.read("feed_records")

    def payloads(self) -> DataFrame:
        """Return raw provider responses, one per ingest run attempt."""
        return self.read("feed_payloads")
