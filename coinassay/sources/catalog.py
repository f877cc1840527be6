"""Register the store in the Spark SQL catalog and list its tables.

Tables are external: they only reference the store's files, so dropping one deletes no data.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coinassay import schemas
from coinassay.functions.text import sql_string_literal
from coinassay.sources.filesystem import Location
from coinassay.sources.parquet import AppendTable
from coinassay.sources.snapshots import SnapshotTable
from coinassay.sources.store import Store

ANALYTICS_VIEW = "v_coin_analytics"

# Table comment that identifies store tables in the catalog.
_STORE_TABLE_COMMENT = "A table of a coinassay store"


def publish_view(df: DataFrame) -> DataFrame:
    """Create or replace the session-scoped temp view `v_coin_analytics` from `df`."""
    df.createOrReplaceTempView(ANALYTICS_VIEW)
    return df.sparkSession.table(ANALYTICS_VIEW)


def register_store(store: Store, database: str) -> None:
    """Register the store's four tables in a dedicated database without copying data.

    Re-running points the tables at the current data. A table with both exported and appended
    rows spans two locations, so it becomes a view over `<name>_exported` and `<name>_appended`.
    """
    if not database.isidentifier():
        raise ValueError(f"Not a plain database name: {database!r}")
    spark, root = store.spark, store.root.qualified()
    store.create_missing_tables()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_string_literal(f'{root}/catalog')}"
    )
    _create_or_relocate_table(
        f"{database}.coins", store.coin_table.location(), schemas.COINS
    )
    _create_or_relocate_table(
        f"{database}.coin_classifications", store.label_table.location(), schemas.LABELS
    )
    _register_append_table(f"{database}.price_snapshots", store.snapshot_table)
    _register_append_table(f"{database}.run_log", store.log_table)
    spark.sql(
        f"ALTER DATABASE {database} SET DBPROPERTIES (store = {sql_string_literal(root)})"
    )


def is_store_registered(store: Store, database: str) -> bool:
    """Return whether `database` is in the session catalog and was last registered with `store`."""
    if not store.spark.catalog.databaseExists(database):
        return False
    details = dict(store.spark.sql(f"DESCRIBE DATABASE EXTENDED {database}").collect())
    return f"(store,{store.root.qualified()})" in details["Properties"]


def list_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return the store's base tables from the catalog, excluding views and unrelated tables."""
    tables = spark.catalog.listTables(database)
    base_table_names = [
        t.name
        for t in tables
        if t.tableType == "EXTERNAL" and t.description == _STORE_TABLE_COMMENT
    ]
    partition_cols = SnapshotTable.PARTITIONS.names
    return {
        name: spark.table(f"{database}.{name}").drop(*partition_cols)
        for name in base_table_names
    }


def _register_append_table(name: str, table: AppendTable) -> None:
    seed = table.live_seed()
    partitions = table.partitions()
    backing_tables = f"{name}_exported", f"{name}_appended"
    if seed and partitions:
        _create_or_relocate_table(backing_tables[0], seed, table.schema)
        _register_partitions(backing_tables[1], table, partitions)
        if _get_table_type(table.spark, name) != "VIEW":
            _unregister(table.spark, name)
            selects = (
                f"SELECT {', '.join(table.schema.names)} FROM {backing_table}"
                for backing_table in backing_tables
            )
            table.spark.sql(f"CREATE VIEW {name} AS {' UNION ALL '.join(selects)}")
        return
    if seed:
        _create_or_relocate_table(name, seed, table.schema)
    else:
        _register_partitions(name, table, partitions)
    for backing_table in backing_tables:
        _unregister(table.spark, backing_table)


def _register_partitions(
    name: str, table: AppendTable, partitions: dict[tuple[str, ...], Location]
) -> None:
    """Add new partitions, recreating the table if any were removed (e.g. by compaction)."""
    spark = table.spark
    partition_cols = table.PARTITIONS.names
    _create_or_relocate_table(name, table.folder, table.stored_schema, partition_cols)
    partition_rows = spark.sql(f"SHOW PARTITIONS {name}").collect()
    registered = {
        tuple(segment.partition("=")[2] for segment in path.split("/"))
        for (path,) in partition_rows
    }
    if registered - partitions.keys():
        _register_partitions(f"{name}_next", table, partitions)
        _unregister(spark, name)
        spark.sql(f"ALTER TABLE {name}_next RENAME TO {name}")
        return

    def build_partition_clause(values: tuple[str, ...]) -> str:
        spec = ", ".join(
            f"{column} = {sql_string_literal(value)}"
            for column, value in zip(partition_cols, values)
        )
        return f"PARTITION ({spec}) LOCATION {sql_string_literal(partitions[values].qualified())}"

    if new_partitions := sorted(partitions.keys() - registered):
        spark.sql(
            f"ALTER TABLE {name} ADD {' '.join(map(build_partition_clause, new_partitions))}"
        )


def _create_or_relocate_table(
    name: str,
    location: Location,
    schema: StructType,
    partitioned_by: Iterable[str] = (),
) -> None:
    """Point a table with matching columns at `location`, or (re)create the table there.

    Altering the location in place keeps the table available to readers throughout.
    """
    spark = location.spark
    location_clause = f"LOCATION {sql_string_literal(location.qualified())}"
    if (
        _get_table_type(spark, name) == "TABLE"
        and _get_column_names(spark, name) == schema.names
    ):
        spark.sql(f"ALTER TABLE {name} SET {location_clause}")
        return
    _unregister(spark, name)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    )
    comment_clause = f"COMMENT {sql_string_literal(_STORE_TABLE_COMMENT)}"
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} {location_clause} {comment_clause}"
    )


def _get_column_names(spark: SparkSession, name: str) -> list[str]:
    return [column for (column,) in spark.sql(f"SHOW COLUMNS IN {name}").collect()]


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return `TABLE`, `VIEW` or None. Reject managed tables, as dropping one deletes its files."""
    if not spark.catalog.tableExists(name):
        return None
    table_type = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}.get(
        spark.catalog.getTable(name).tableType
    )
    if table_type is None:
        raise ValueError(f"{name} exists and is not a table of a store.")
    return table_type


def _unregister(spark: SparkSession, name: str) -> None:
    if table_type := _get_table_type(spark, name):
        spark.sql(f"DROP {table_type} {name}")
