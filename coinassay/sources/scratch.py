"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set up `spark.checkpoint.dir` for `DataFrame.checkpoint` and return its path.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="coinassay-")
    if not current_dir:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/coinassay/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage, preserving partitioning and order."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_scratch(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    Prefer this to `materialize` for wide DataFrames where later steps benefit from column pruning.
    """
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
