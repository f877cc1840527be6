"""Streaming ingestion of raw provider responses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coinassay.jobs.ingest import (
    filter_unloaded_payloads,
    validate_and_quarantine_payloads,
)
from coinassay.jobs.load import RecordLoadBatch
from coinassay.jobs.publish import refresh_published_views
from coinassay.jobs.run_log import logged_load
from coinassay.operators.payloads import LANDING_ORDER, explode_records
from coinassay.sources.store import Store
from coinassay.streaming.sinks import StreamRunner


def start_ingest(
    payloads: DataFrame, store_root: str, run: StreamRunner
) -> StreamingQuery:
    """Start a query that loads valid payloads into the store and logs each micro-batch.

    The stream is stateless. The store tracks which payloads it has loaded, so late payloads are
    never dropped, and redeliveries and replays are idempotent.
    """

    def process_batch(batch_df: DataFrame) -> None:
        store = Store(batch_df.sparkSession, store_root)
        with logged_load(store) as log:
            unloaded_df = filter_unloaded_payloads(
                store, validate_and_quarantine_payloads(store, batch_df)
            )
            counts = RecordLoadBatch(
                store, explode_records(unloaded_df), LANDING_ORDER
            ).load()
            store.loaded_payloads.append(unloaded_df)
            log.success(counts.rows_inserted)
        # Micro-batches run in a cloned session, but readers use the session that started the query.
        refresh_published_views(Store(payloads.sparkSession, store_root))

    return run.for_each_batch(payloads, process_batch)
