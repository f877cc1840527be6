"""Hourly ingestion of raw provider payloads, and replay of failed runs.

IDs used to filter payloads are staged first. This gives Spark size statistics, so a small set of
IDs is broadcast and the large payload bodies are not shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinassay.functions.times import snapshot_hour
from coinassay.jobs.load import RecordLoadBatch
from coinassay.jobs.run_log import logged_load
from coinassay.operators import payloads as responses
from coinassay.operators.records import is_valid
from coinassay.schemas import FAILED, SUCCESS
from coinassay.session import run_concurrently
from coinassay.sources.scratch import materialize, stage_to_scratch
from coinassay.sources.store import Store


@dataclass(frozen=True)
class IngestReport:
    """Result of an ingest. `runs` has one row per run with its status and counts."""

    runs: DataFrame

    @property
    def succeeded(self) -> bool:
        """Whether every run had a valid payload and was loaded."""
        return self.runs.filter(F.col("status") != SUCCESS).isEmpty()


def ingest(store: Store, payloads: DataFrame) -> IngestReport:
    """Load the first valid payload of each run in `payloads`, and log every run.

    A run with no valid payload is reported and logged as failed without blocking the others.
    Rejected payloads and dropped records go to the store's quarantine tables. If the load itself
    fails, all its runs are logged as failed, so `replay_failed_runs` can pick them up, and the
    error is re-raised. Payloads that were already loaded are skipped.
    """
    with logged_load(store, payloads.select("run_id")) as run_log:
        runs = _load_runs(store, payloads).drop("payload_id")
        run_log.outcomes(runs)
    return IngestReport(runs)


def ingest_new_runs(store: Store, payloads: DataFrame) -> IngestReport:
    """Ingest only runs missing from the run log, so the landing directory can retain old runs."""
    new_run_ids = store.log_table.unseen(
        payloads.select("run_id").distinct(), ["run_id"]
    )
    return ingest(
        store,
        payloads.join(stage_to_scratch(new_run_ids, "new-runs"), "run_id", "left_semi"),
    )


def replay_failed_runs(store: Store, payloads: DataFrame) -> DataFrame:
    """Load the retained payloads of runs logged as failed, and log each replay.

    Returns an `outcome` per failed run: `replayed`, `rejected` if none of its payloads is valid,
    or `no_payload`. Existing snapshots and log rows are never modified, and replaying a payload
    again leaves the coins unchanged.
    """
    status = F.col("status")
    failed_ids = stage_to_scratch(
        store.runs().filter(status == FAILED).select("run_id").distinct(), "failed-runs"
    )
    replay_payloads = payloads.join(failed_ids, "run_id", "left_semi")
    with logged_load(store, replay_payloads.select("run_id")) as run_log:
        runs = _load_runs(store, replay_payloads)
        run_log.outcomes(runs.filter(status == SUCCESS))
    outcome = F.when(status == SUCCESS, "replayed").when(status == FAILED, "rejected")
    return failed_ids.join(runs, "run_id", "left").select(
        "run_id",
        outcome.otherwise("no_payload").alias("outcome"),
        "payload_id",
        F.coalesce("rows_inserted", F.lit(0)).alias("rows_inserted"),
    )


def validate_and_quarantine_payloads(
    store: Store, payloads: DataFrame, parse_records: bool = True
) -> DataFrame:
    """Deduplicate and validate payloads, quarantine rejected ones, and return all with a `verdict`."""
    validated = responses.validate_payloads(responses.deduplicate_payloads(payloads))
    staged = stage_to_scratch(
        validated if parse_records else validated.drop("records"), "payloads"
    )
    _quarantine_rejected(store, staged)
    return staged


def filter_unloaded_payloads(store: Store, validated: DataFrame) -> DataFrame:
    """Return accepted payloads not yet loaded. Mark them as loaded after writing their snapshots."""
    accepted = validated.filter(F.col("verdict") == responses.ACCEPTED)
    if not store.loaded_payloads.exists():
        return accepted
    new_ids = store.loaded_payloads.unseen(
        accepted.select("payload_id"), ["payload_id"]
    )
    return accepted.join(
        stage_to_scratch(new_ids, "new-payloads"), "payload_id", "left_semi"
    )


def _load_runs(store: Store, payloads: DataFrame) -> DataFrame:
    """Load one payload per run, and attribute each new snapshot to the first run that supplied it."""
    selected = responses.select_first_accepted_and_rejected(
        responses.validate_payloads(payloads)
    )
    n_valid = F.array_size(F.filter("records", is_valid))
    staged = stage_to_scratch(selected.withColumn("n_valid", n_valid), "payloads")
    new_payloads = filter_unloaded_payloads(store, staged)
    batch = RecordLoadBatch(
        store, responses.explode_records(new_payloads, "run_id"), responses.RUN_ORDER
    )
    steps = [
        lambda: materialize(batch.prepare(keep=["run_id"])),
        lambda: _quarantine_rejected(store, staged),
    ]
    new_snapshots, _ = run_concurrently(store.spark, steps)
    store.snapshot_table.append(new_snapshots)
    store.loaded_payloads.append(new_payloads)

    runs = responses.select_payload_per_run(staged, "n_records", "n_valid")
    fetched_count, valid_count = (
        F.coalesce(name, F.lit(0)).cast("long") for name in ("n_records", "n_valid")
    )
    return runs.join(new_snapshots.groupBy("run_id").count(), "run_id", "left").select(
        "run_id",
        F.when(F.col("error_message").isNull(), SUCCESS)
        .otherwise(FAILED)
        .alias("status"),
        snapshot_hour(F.col("fetched_at")).alias("snapshot_timestamp"),
        fetched_count.alias("fetched"),
        (fetched_count - valid_count).alias("dropped"),
        valid_count.alias("coins_affected"),
        F.coalesce("count", F.lit(0)).alias("rows_inserted"),
        "error_message",
        "payload_id",
    )


def _quarantine_rejected(store: Store, validated: DataFrame) -> None:
    store.rejected_payloads.append_unseen(
        responses.rejected_payloads(validated), ["payload_id"]
    )
