"""Helpers for running NumPy code over texts in Spark tasks, in batches of a few megabytes."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from coinassay.llm.arrays import chunk_slices

# Working memory is a small multiple of this size or of the longest text, whichever is larger.
PORTION_BYTES = 1 << 20

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class BroadcastModel:
    """A bounded-size model, broadcast once per executor and deserialized once per Python worker.

    Each worker reuses the model, including its caches, across the tasks of a stage.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._sent = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self) -> Any:
        """The deserialized model, for use inside a task."""
        payload = self._sent.value
        if "value" not in payload:
            payload["value"] = pickle.loads(payload.pop("packed"))
        return payload["value"]

    def release(self) -> None:
        """Destroy the broadcast. Call this only after the model's results have been written."""
        self._sent.destroy()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a limit is already set.

    Each task holds several off-heap copies of a batch, and Spark's default is 64 MB.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(4 * PORTION_BYTES))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `PORTION_BYTES` in `column`, which must be non-null."""
    for batch in batches:
        for row_slice in chunk_slices(
            pc.binary_length(batch[column]).to_numpy(), PORTION_BYTES
        ):
            yield batch[row_slice]
        # Arrow's memory pool would otherwise retain freed memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def make_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Callable:
    """Create an Arrow UDF that applies `func` to a non-null text column in chunks."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = split_batches_by_bytes([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays([func(chunk["text"]) for chunk in chunks])

    # Prevent the optimizer from evaluating the UDF once for a filter and again for the projection.
    return apply_in_chunks.asNondeterministic()
