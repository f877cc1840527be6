"""Streaming query runners and sinks that incrementally maintain output tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coinassay.operators.merge import upsert
from coinassay.session import (
    SHUFFLE_PARTITIONS_KEY,
    session_settings,
    get_shuffle_partitions,
)
from coinassay.sources.filesystem import Location
from coinassay.sources.parquet import VersionedTable, VersionedDirectory, empty_table
from coinassay.sources.parted import PartitionedTable
from coinassay.sources.scratch import materialize

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# State is unbounded without a watermark. RocksDB keeps it on disk and uploads only the changelog.
_ROCKSDB_STATE_CONF = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_PARTITION_COL = "part"


@dataclass(frozen=True)
class StreamRunner:
    """Start streaming queries with shared settings, with one method per sink type.

    State is stored in RocksDB unless the session configures another state store provider.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. Reuse it to resume the query.
        every: Trigger interval, such as `1 hour`. If unset, the query processes all available
            data and stops.
        state_partitions: Number of state partitions, and of buckets in an output table bucketed
            by coin. Defaults to the shuffle partition count and is fixed on the first run.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None

    def for_each_batch(
        self,
        rows: DataFrame,
        handler: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` on each micro-batch of `rows`. A batch may be replayed after a crash."""
        writer = rows.writeStream.outputMode(mode).foreachBatch(
            lambda batch_df, _: handler(batch_df)
        )
        return self._start(rows.sparkSession, writer)

    def append_to(self, rows: DataFrame, folder: str) -> StreamingQuery:
        """Append each row exactly once to Parquet files in `folder`."""
        writer = rows.writeStream.format("parquet").option("path", folder)
        return self._start(rows.sparkSession, writer)

    def merge_into(
        self,
        rows: DataFrame,
        folder: str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        reduce: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
        part: Column | None = None,
        then: Callable[[DataFrame], None] | None = None,
    ) -> StreamingQuery:
        """Merge each micro-batch exactly once into the affected partitions of a table.

        `reduce` converts a micro-batch into changes; for an aggregation, the batch contains only
        updated rows. `merge` takes the existing rows of the affected partitions and the changes,
        and returns the new contents of those partitions. `part` is a date or numeric partition
        expression and defaults to a hash bucket of `coin_id`. `then` is called with the full
        table after each micro-batch.
        """
        default_buckets = self._partitions(rows.sparkSession)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            table = PartitionedTable(Location(spark, folder), _PARTITION_COL)
            state = table.state()
            batch_key = [Location(spark, self.checkpoint).qualified(), batch_id]
            num_buckets = state.notes["buckets"] if state else default_buckets
            partition_expr = (
                F.pmod(F.xxhash64("coin_id"), F.lit(num_buckets))
                if part is None
                else part
            )
            # Spark commits streaming state only if the batch is fully consumed, even on a replay.
            changes = materialize(reduce(batch_df))
            if not state or state.notes["last_batch"] != batch_key:
                affected_partitions = {
                    str(value)
                    for (value,) in changes.select(partition_expr).distinct().collect()
                }
                existing = (
                    table.read(state, affected_partitions)
                    if state
                    else empty_table(spark, changes.schema)
                )
                merged = merge(existing.select(changes.columns), changes).withColumn(
                    _PARTITION_COL, partition_expr
                )
                metadata = {"buckets": num_buckets, "last_batch": batch_key}
                table.replace(merged.hint("rebalance", _PARTITION_COL), metadata)
            if then:
                then(read_table(spark, folder))

        writer = rows.writeStream.outputMode("update").foreachBatch(merge_batch)
        return self._start(rows.sparkSession, writer)

    def upsert_into(
        self, updates: DataFrame, folder: str, key: Sequence[str], **options
    ) -> StreamingQuery:
        """Upsert an aggregation's updated rows by `key`. See `merge_into` for the options."""
        return self.merge_into(updates, folder, partial(upsert, key=key), **options)

    def rewrite(self, aggregates: DataFrame, folder: str) -> StreamingQuery:
        """Overwrite the table in `folder` with a small aggregation's full result on each batch."""
        return self.for_each_batch(
            aggregates, partial(replace_table, folder=folder), "complete"
        )

    def _partitions(self, spark: SparkSession) -> int:
        return self.state_partitions or get_shuffle_partitions(spark)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_CONF.items()
        }
        settings[SHUFFLE_PARTITIONS_KEY] = str(self._partitions(spark))
        # A streaming query copies the session configuration when it starts.
        with session_settings(spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of the streaming output table in `folder`."""
    table = PartitionedTable(Location(spark, folder), _PARTITION_COL)
    if state := table.state():
        return table.read(state).drop(_PARTITION_COL)
    return spark.read.parquet(VersionedDirectory(table.folder).require_current().path)


def replace_table(rows: DataFrame, folder: str) -> None:
    """Write `rows` as the current version of the table in `folder`."""
    VersionedTable(Location(rows.sparkSession, folder), rows.schema).replace(rows)


def list_superseded_output(
    spark: SparkSession, folder: str, keep: int = 2
) -> list[str]:
    """List paths unused by the latest `keep` versions of a streaming table or a job's releases."""
    table = PartitionedTable(Location(spark, folder), _PARTITION_COL)
    layouts = (VersionedDirectory(table.folder), table)
    return [
        location.path
        for layout in layouts
        for location in layout.superseded(max(1, keep))
    ]
