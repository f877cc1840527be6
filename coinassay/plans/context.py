"""Shared helpers for named queries: default as-of times, scratch stores and SQL loading."""

from datetime import datetime
from importlib.resources import files
from string import Template

from pyspark.sql import SparkSession

from coinassay.sources.filesystem import Location
from coinassay.sources.scratch import scratch_path
from coinassay.sources.store import Store, StoreTables
from coinassay.sources.tables import Tables

# The default as-of times are fixed to keep query results reproducible: midnight after the last
# stored hour, and midnight after the last hour of the feed that has not been loaded yet.
STORE_AS_OF = datetime(2026, 4, 15)
FEED_AS_OF = datetime(2026, 4, 25)


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables in `folder`, which contains either an export or a live store."""
    if Store.lies_in(Location(spark, folder)):
        return StoreTables(Store(spark, folder))
    return Tables(spark, folder)


def create_scratch_store(tables: Tables) -> Store:
    """Create a store in the scratch directory, seeded with the given tables."""
    return Store.from_export(tables, scratch_path(tables.spark, "store"))


def load_query_sql(name: str) -> str:
    """Load a query's equivalent DuckDB SQL, recursively expanding `${query_name}` includes."""
    template = Template(
        (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {include: load_query_sql(include) for include in template.get_identifiers()}
    )
