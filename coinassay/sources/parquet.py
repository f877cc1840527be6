"""Versioned and append-only Parquet tables in which a failed write never corrupts existing data.

Parquet has no upsert, and overwriting a directory deletes it before the new rows are written. A
table is therefore either rewritten to a new version directory or append-only. Both kinds can be
initialized from a `seed`: existing Parquet data that is read in place and never copied or
modified. Each table assumes a single writer.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinassay import schemas
from coinassay.sources.filesystem import Location

LOAD_ID_COL = "load_id"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(0).drop("id").filter("false"), schema)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing columns with nulls."""
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        [
            f"CAST({quoted_cols.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


class VersionedDirectory:
    """A directory of numbered versions. Readers see only the latest committed version."""

    _NAME = re.compile(r"v\d{10}")
    _COMPLETE = "_COMPLETE"

    def __init__(self, folder: Location):
        self.folder = folder

    def newest(self, limit: int) -> list[Location]:
        """Return up to `limit` committed versions, newest first."""
        versions = (self.folder / name for name in reversed(self._names()))
        return list(
            islice((v for v in versions if (v / self._COMPLETE).exists()), limit)
        )

    def current(self) -> Location | None:
        """Return the latest committed version, or None if there is none."""
        return next(iter(self.newest(1)), None)

    def require_current(self) -> Location:
        """Return the latest committed version, or raise FileNotFoundError if there is none."""
        if version := self.current():
            return version
        raise FileNotFoundError(
            f"Nothing complete has been written to {self.folder.path}"
        )

    def superseded(self, num_retained: int) -> list[Location]:
        """Return versions, committed or not, older than the last `num_retained` committed ones."""
        retained = self.newest(num_retained)
        versions = [self.folder / name for name in self._names()]
        return [
            version
            for version in versions
            if retained and version.path < retained[-1].path
        ]

    @contextmanager
    def new(self) -> Iterator[Location]:
        """Yield the next version's location and commit it if the block exits without error."""
        max_version = max((int(name[1:]) for name in self._names()), default=0)
        version = self.folder / f"v{max_version + 1:010d}"
        yield version
        (version / self._COMPLETE).write_text()

    def _names(self) -> list[str]:
        return [name for name in self.folder.names() if self._NAME.fullmatch(name)]


class VersionedTable:
    """A table rewritten in full on each write. Existing DataFrames stay pinned to their version."""

    def __init__(
        self, folder: Location, schema: StructType, seed: Location | None = None
    ):
        self.spark = folder.spark
        self.schema = schema
        self.seed = _location_if_exists(seed)
        self.versions = VersionedDirectory(folder)

    def location(self) -> Location | None:
        """Return the location of the current data, or None if the table does not exist."""
        return self.versions.current() or self.seed

    def create_if_absent(self) -> None:
        """Write an empty initial version if the table does not exist."""
        if self.location() is None:
            self.replace(empty_table(self.spark, self.schema))

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if the table does not exist."""
        return _read_parquet(self.spark, self.location(), self.schema)

    def replace(self, df: DataFrame) -> None:
        """Write `df` as a new version. It may be derived from the version it replaces."""
        with self.versions.new() as version:
            conform_to_schema(df, self.schema).write.parquet(version.path)


class AppendTable:
    """An append-only table with one partition directory per load.

    Each load is written to a hidden staging directory and renamed on completion. Appending directly
    to a shared directory is unsafe: Spark would later commit files left there by a killed job.
    """

    PARTITIONS = schemas.build_schema(**{LOAD_ID_COL: schemas.STRING})

    def __init__(
        self, folder: Location, schema: StructType, seed: Location | None = None
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.stored_schema = StructType([*schema, *self.PARTITIONS])
        self.seed = _location_if_exists(seed)

    def exists(self) -> bool:
        """Return whether the table has a seed or its own directory."""
        return self.seed is not None or self.folder.exists()

    def create_if_absent(self) -> None:
        """Create the table directory if the table does not exist."""
        if not self.exists():
            self.append(empty_table(self.spark, self.schema))

    def live_seed(self) -> Location | None:
        """Return the seed location if readers still need it."""
        return self.seed

    def partitions(self) -> dict[tuple[str, ...], Location]:
        """Return active partition directories, excluding the seed, keyed by `PARTITIONS` values."""
        return {
            (load_id,): path
            for load_id, path in self.folder.partitions(LOAD_ID_COL).items()
        }

    def seeded(self) -> DataFrame:
        """Read the seed rows."""
        return _read_parquet(self.spark, self.seed, self.schema)

    def appended(self) -> DataFrame:
        """Read the rows in the load partitions, excluding the seed."""
        return self._loads([self.folder] if self.folder.exists() else []).select(
            self.schema.names
        )

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        return self.seeded().unionByName(self.appended())

    def stream(self) -> DataFrame:
        """Stream the existing rows and all future appends."""
        loads_df = self._stream_of_loads().select(self.schema.names)
        if self.seed is None:
            return loads_df
        # A file stream source requires a directory or glob, and the seed may be a single file.
        seed_glob = f"{self.seed.path[:-1]}[{self.seed.path[-1]}]"
        return (
            self.spark.readStream.schema(self.schema)
            .parquet(seed_glob)
            .unionByName(loads_df)
        )

    def append(self, df: DataFrame) -> int:
        """Append `df` atomically and return the number of rows written.

        Rows are counted in the write stage, where retried tasks are not double-counted.
        """
        load_id = uuid.uuid4().hex
        observation = Observation()
        staging_dir = self.folder / f"_pending-{load_id}"
        output_df = self._lay_out(conform_to_schema(df, self.schema))
        observed_df = output_df.observe(observation, F.count("*").alias("rows"))
        partition_cols = [name for name in self.PARTITIONS.names if name != LOAD_ID_COL]
        observed_df.write.partitionBy(partition_cols).parquet(staging_dir.path)
        staging_dir.rename_to(self.folder / f"{LOAD_ID_COL}={load_id}")
        return observation.get["rows"]

    def unseen(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose key is not already in the table.

        The first key column should increase over time so Parquet statistics can skip older loads.
        """
        if not self.exists():
            return df
        min_key, max_key = (
            df.agg(agg_func(key[0])).scalar() for agg_func in (F.min, F.max)
        )
        keys_df = (
            self.read()
            .filter(F.col(key[0]).between(min_key, max_key))
            .select(*key)
            .distinct()
        )
        # Spark only applies skew join optimization if neither side is a direct aggregation output.
        return df.join(keys_df.hint("rebalance"), list(key), "left_anti")

    def append_unseen(self, df: DataFrame, key: Sequence[str]) -> int:
        """Append only rows with new keys, making replays idempotent."""
        return self.append(self.unseen(df, key))

    def _loads(self, load_dirs: Sequence[Location]) -> DataFrame:
        if not load_dirs:
            return empty_table(self.spark, self.stored_schema)
        reader = self.spark.read.schema(self.stored_schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(load_dir.path for load_dir in load_dirs))

    def _stream_of_loads(self) -> DataFrame:
        self.folder.make_folder()
        return self.spark.readStream.schema(self.stored_schema).parquet(
            self.folder.path
        )

    def _lay_out(self, df: DataFrame) -> DataFrame:
        return df


def _location_if_exists(location: Location | None) -> Location | None:
    return location if location and location.exists() else None


def _read_parquet(
    spark: SparkSession, location: Location | None, schema: StructType
) -> DataFrame:
    if location is None:
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(location.path)
