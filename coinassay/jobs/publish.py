"""Publish the analytics SQL view and versioned dataset releases."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.operators.analytics import coin_analytics
from coinassay.operators.analytics_sql import analytics_sql
from coinassay.session import run_concurrently
from coinassay.sources.catalog import (
    ANALYTICS_VIEW,
    publish_view,
    register_store,
    is_store_registered,
)
from coinassay.sources.filesystem import Location
from coinassay.sources.parquet import VersionedDirectory
from coinassay.sources.store import Store
from coinassay.sources.tables import MarketData


class _SessionView(NamedTuple):
    """Settings of a session-scoped view. `root` is the store's path, or None for an export."""

    root: str | None
    as_of: datetime | None
    rules: Rules


_SESSION_VIEWS: WeakKeyDictionary[SparkSession, _SessionView] = WeakKeyDictionary()


def build_analytics_view(
    data: MarketData, as_of: datetime | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the analytics view over a store or an export. `as_of` defaults to query time."""
    return coin_analytics(data.coins(), data.snapshots(), data.labels(), as_of, rules)


def publish_analytics(
    data: MarketData, as_of: datetime | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish and return the session-scoped analytics view. Loads in this session refresh it."""
    root = data.root.qualified() if isinstance(data, Store) else None
    _SESSION_VIEWS[data.spark] = _SessionView(root, as_of, rules)
    return publish_view(build_analytics_view(data, as_of, rules))


def publish_database(
    store: Store,
    database: str,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> str:
    """Register the four tables and the analytics view in a database; return the qualified view name.

    The database is recorded in the store, and every job that modifies the store refreshes it.
    `as_of` defaults to query time.
    """
    register_store(store, database)
    view_name = f"{database}.{ANALYTICS_VIEW}"
    store.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS {analytics_sql(database, as_of, rules)}"
    )
    if not (marker_file := _database_registry_path(store) / database).exists():
        marker_file.write_text()
    return view_name


def refresh_published_views(store: Store) -> None:
    """Refresh the store's registered databases, and the session view if it reads from this store."""
    for database in _database_registry_path(store).names():
        if database.isidentifier() and is_store_registered(store, database):
            register_store(store, database)
    view = _SESSION_VIEWS.get(store.spark)
    if view and view.root == store.root.qualified():
        publish_analytics(store, view.as_of, view.rules)


def write_release(
    folder: str, datasets: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write datasets as the next release in `folder`, and return DataFrames over the written files.

    A release becomes visible to readers only after all its datasets are written. Most datasets
    are too small to saturate a cluster, so they are written concurrently.
    """
    spark = next(iter(datasets.values())).sparkSession
    with VersionedDirectory(Location(spark, folder)).new() as release:

        def write_dataset(name: str) -> DataFrame:
            path = (release / name).path
            datasets[name].write.parquet(path)
            return spark.read.schema(datasets[name].schema).parquet(path)

        written = run_concurrently(
            spark, [partial(write_dataset, name) for name in datasets]
        )
    return dict(zip(datasets, written))


def read_release(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the datasets of the latest complete release in `folder`."""
    release = VersionedDirectory(Location(spark, folder)).require_current()
    names = [name for name in release.names() if not name.startswith(("_", "."))]
    return {name: spark.read.parquet((release / name).path) for name in names}


def _database_registry_path(store: Store) -> Location:
    return store.root / "_databases"
