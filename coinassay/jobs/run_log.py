"""Best-effort logging of ingest runs. A failed log write never fails the run."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinassay.functions.times import timestamp_literal, utc_now
from coinassay.jobs.publish import refresh_published_views
from coinassay.schemas import FAILED, SUCCESS
from coinassay.sources.store import Store

logger = logging.getLogger(__name__)


class RunLog:
    """Times one load and logs its outcome."""

    def __init__(self, store: Store):
        self.store = store
        self._started = time.monotonic()
        # Fallback ID for loads without a provider run ID: the start time in epoch microseconds.
        self._own_id = time.time_ns() // 1000

    def outcomes(self, runs: DataFrame) -> bool:
        """Log rows of `run_id`, `status`, `rows_inserted` and `error_message`.

        Runs loaded together share the same duration. Returns False if the write fails.
        """
        timing_cols = {
            "run_at": timestamp_literal(utc_now()),
            "duration_seconds": F.lit(round(time.monotonic() - self._started, 2)),
        }
        try:
            self.store.log_table.append(runs.withColumns(timing_cols))
        except Exception:
            logger.warning("Could not write the run log.", exc_info=True)
            return False
        return True

    def success(self, rows_inserted: int) -> None:
        """Log the whole load as one successful run."""
        outcome_cols = {"status": F.lit(SUCCESS), "rows_inserted": F.lit(rows_inserted)}
        self.outcomes(self._own_run().withColumns(outcome_cols))

    def failure(self, error: Exception, run_ids: DataFrame | None = None) -> None:
        """Log each of `run_ids` as failed, or one failed run if they are missing or unreadable."""
        outcome_cols = {
            "status": F.lit(FAILED),
            "rows_inserted": F.lit(0),
            "error_message": F.lit(f"{type(error).__name__}: {error}"),
        }
        if run_ids is None or not self.outcomes(
            run_ids.distinct().withColumns(outcome_cols)
        ):
            self.outcomes(self._own_run().withColumns(outcome_cols))

    def _own_run(self) -> DataFrame:
        return self.store.spark.range(self._own_id, self._own_id + 1, 1, 1).toDF(
            "run_id"
        )


@contextmanager
def logged_load(store: Store, run_ids: DataFrame | None = None) -> Iterator[RunLog]:
    """Yield a `RunLog` for a load, and refresh the published views once the load succeeds.

    The caller is responsible for logging success. Exceptions are logged as failures and re-raised.
    """
    run_log = RunLog(store)
    try:
        yield run_log
    except Exception as error:
        run_log.failure(error, run_ids)
        raise
    refresh_published_views(store)
