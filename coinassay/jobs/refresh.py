"""End-to-end jobs that refresh a store or its summary in a single call."""

from datetime import datetime

from pyspark.sql import DataFrame

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.jobs.backfill import backfill
from coinassay.jobs.classify import classify
from coinassay.jobs.ingest import IngestReport, ingest
from coinassay.operators import summary
from coinassay.operators.merge import first_snapshots
from coinassay.operators.records import clean_records
from coinassay.sources.parquet import VersionedTable
from coinassay.sources.store import Store


def bootstrap(
    store: Store,
    payloads: DataFrame,
    regulated: DataFrame,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> IngestReport:
    """Build a store from archived payloads: create its tables, ingest, classify and publish the view.

    Rerunning adds no coins or snapshots.
    """
    store.create_missing_tables()
    report = ingest(store, payloads)
    classify(store, regulated, as_of, rules)
    return report


def load_and_score(
    store: Store,
    records: DataFrame,
    regulated: DataFrame,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load records, refresh the labels and return the published view over the written tables."""
    backfill(store, records)
    return classify(store, regulated, as_of, rules).view


def update_coin_stats(store: Store, records: DataFrame) -> DataFrame:
    """Incrementally update the per-coin summary with the snapshots in `records` and return it.

    Only the first call scans the stored history. Call this for every batch, either before or after
    loading it. Reapplying a batch is a no-op.
    """
    table = VersionedTable(store.summary_folder, summary.SUMMARY_SCHEMA)
    if table.location() is None:
        table.replace(summary.summarize_history(store.snapshots()))
    table.replace(
        summary.update_summary(table.read(), first_snapshots(clean_records(records)))
    )
    return summary.summary_statistics(table.read())
