"""Audit queries for the store and its ingest runs."""

from pyspark.sql import DataFrame, SparkSession

from coinassay.jobs.audit import audit_store
from coinassay.jobs.publish import publish_database
from coinassay.operators import audit, delivery, runs
from coinassay.operators.payloads import validate_payloads
from coinassay.operators.records import clean_records
from coinassay.plans.context import STORE_AS_OF, open_tables, create_scratch_store
from coinassay.sources import catalog
from coinassay.sources.scratch import materialize, scratch_path


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit inventory and screening results, and return the one-row summary."""
    return audit_store(open_tables(spark, data_dir), scratch_path(spark, "audit"))[
        "summary"
    ]


def store_catalog(
    spark: SparkSession, data_dir: str, database: str = "coinassay"
) -> DataFrame:
    """Register the store and its view in the catalog, and list each table's columns and size."""
    store = create_scratch_store(open_tables(spark, data_dir))
    publish_database(store, database, STORE_AS_OF)
    return audit.list_columns(catalog.list_tables(spark, database))


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot count, distinct hour count and time range of the stored data."""
    return audit.snapshot_coverage(open_tables(spark, data_dir).snapshots())


def latest_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all snapshots for the latest stored hour."""
    return audit.latest_hour_snapshots(open_tables(spark, data_dir).newest_snapshots())


def top_by_market_cap(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` coins by market cap in the latest hour, with their turnover."""
    return audit.top_by_market_cap(_load_latest_listing(spark, data_dir), k)


def peg_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coins priced near one dollar in the latest hour."""
    return audit.peg_candidates(_load_latest_listing(spark, data_dir))


def suspicious_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coins whose volume exceeds their market cap in the latest hour."""
    return audit.suspicious_volume(_load_latest_listing(spark, data_dir))


def screen_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of both audit screens, with each screen's total row count."""
    previews = audit.screen_previews(materialize(_load_latest_listing(spark, data_dir)))
    return audit.stack(previews, "screen").select(
        "screen",
        "position",
        "coin_id",
        "symbol",
        "market_cap_rank",
        "total",
        "remaining",
    )


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned snapshots, labels and regulated ids, and coins with no snapshots."""
    tables = open_tables(spark, data_dir)
    return audit.find_orphan_ids(
        tables.coins(), tables.snapshots(), tables.labels(), tables.regulated()
    )


def stale_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coins that are missing from the latest hour but still included in the totals."""
    tables = open_tables(spark, data_dir)
    return audit.stale_coins(tables.coins(), tables.snapshots())


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily reliability and duration metrics for ingest runs."""
    return runs.run_health(open_tables(spark, data_dir).runs())


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the run log's hourly row counts against the stored snapshots."""
    tables = open_tables(spark, data_dir)
    return runs.run_reconciliation(tables.runs(), tables.snapshots())


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals of consecutive hours with no successful ingest run."""
    return runs.ingest_outages(open_tables(spark, data_dir).runs())


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs recovered or abandoned at each attempt, to size the retry budget."""
    return delivery.retry_outcomes(
        validate_payloads(open_tables(spark, data_dir).payloads())
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots that arrive hours or days late, to help choose a streaming watermark."""
    return delivery.feed_lateness(clean_records(open_tables(spark, data_dir).records()))


def _load_latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return audit.latest_listing(tables.coins(), tables.newest_snapshots())
