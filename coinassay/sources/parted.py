"""A Parquet table that supports overwriting individual partitions, such as days or coin buckets.

    write=<id>/<partition column>=<value>/  one partition's data from one write
    _states/v0000000007/state.json          manifest mapping each partition to a write ID

Files are immutable. Readers use the latest committed manifest, so changes become visible
atomically. The table assumes a single writer.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinassay import schemas
from coinassay.sources.filesystem import Location
from coinassay.sources.parquet import VersionedDirectory, empty_table

_WRITE_ID_COL = "write"


class TableManifest(NamedTuple):
    """One table version: its schema, the write ID of each partition, and writer metadata."""

    schema: str
    parts: dict[str, str]
    notes: dict[str, Any]


class PartitionedTable:
    """A table in `folder` partitioned by a date or integer column."""

    def __init__(self, folder: Location, partition_col: str):
        self.spark = folder.spark
        self.folder = folder
        self.column = partition_col
        self._states = VersionedDirectory(folder / "_states")

    def states(self, limit: int) -> list[TableManifest]:
        """Return up to `limit` manifests, newest first."""
        versions = self._states.newest(limit)
        return [
            TableManifest(**json.loads((version / "state.json").read_text()))
            for version in versions
        ]

    def state(self) -> TableManifest | None:
        """Return the current manifest, or None if nothing has been committed."""
        return next(iter(self.states(1)), None)

    def locations(self, manifest: TableManifest) -> dict[str, Location]:
        """Return the directory of each partition in `manifest`."""
        return {
            partition: self._folder_of(write_id) / f"{self.column}={partition}"
            for partition, write_id in manifest.parts.items()
        }

    def read(
        self, manifest: TableManifest, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) without listing any other directory."""
        schema = StructType.fromJson(json.loads(manifest.schema))
        locations = self.locations(manifest)
        paths = [
            locations[p].path
            for p in locations
            if partitions is None or p in partitions
        ]
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(_with_write_id_field(schema)).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(schema.names)

    def stream(self, manifest: TableManifest) -> DataFrame:
        """Stream the rows referenced by `manifest`, ignoring later writes."""
        schema = StructType.fromJson(json.loads(manifest.schema))
        df = self.spark.readStream.schema(_with_write_id_field(schema)).parquet(
            self.folder.path
        )
        in_manifest = F.concat_ws("/", self.column, _WRITE_ID_COL).isin(
            list(map("/".join, manifest.parts.items()))
        )
        return df.filter(in_manifest).select(schema.names)

    def replace(self, df: DataFrame, metadata: dict[str, Any]) -> None:
        """Overwrite the partitions present in `df`, leaving the others unchanged."""
        write_id = uuid.uuid4().hex
        self.write(df, write_id)
        self.commit([write_id], df.schema, metadata)

    def has_write(self, write_id: str) -> bool:
        """Return whether the write with this ID has completed."""
        return self._folder_of(write_id).exists()

    def write(self, df: DataFrame, write_id: str) -> None:
        """Write `df` atomically. Readers do not see it until it is committed."""
        staging_dir = self.folder / f"_pending-{uuid.uuid4().hex}"
        df.write.partitionBy(self.column).parquet(staging_dir.path)
        staging_dir.rename_to(self._folder_of(write_id))

    def commit(
        self, write_ids: Sequence[str], schema: StructType, metadata: dict[str, Any]
    ) -> None:
        """Atomically commit the given writes, replacing earlier versions of their partitions."""
        partitions = dict(manifest.parts) if (manifest := self.state()) else {}
        for write_id in write_ids:
            partitions |= dict.fromkeys(
                self._folder_of(write_id).partitions(self.column), write_id
            )
        with self._states.new() as version:
            manifest = TableManifest(schema.json(), partitions, metadata)
            (version / "state.json").write_text(json.dumps(manifest._asdict()))

    def superseded(self, num_retained: int) -> list[Location]:
        """Return directories not referenced by the latest `num_retained` manifests.

        Call this only when no write is in progress.
        """
        referenced = {
            entry
            for manifest in self.states(num_retained)
            for entry in manifest.parts.items()
        }
        unreferenced = self._states.superseded(num_retained)
        for write_id, write_dir in self.folder.partitions(_WRITE_ID_COL).items():
            partitions = write_dir.partitions(self.column)
            stale = [
                path
                for value, path in partitions.items()
                if (value, write_id) not in referenced
            ]
            unreferenced += [write_dir] if len(stale) == len(partitions) else stale
        return unreferenced

    def _folder_of(self, write_id: str) -> Location:
        return self.folder / f"{_WRITE_ID_COL}={write_id}"


def _with_write_id_field(schema: StructType) -> StructType:
    return StructType(
        [*schema, *schemas.build_schema(**{_WRITE_ID_COL: schemas.STRING})]
    )
