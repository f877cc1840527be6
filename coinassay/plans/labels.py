"""Queries that detect stablecoins and maintain the label table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coinassay.jobs import classify as job
from coinassay.operators import classify
from coinassay.plans.context import STORE_AS_OF, open_tables, create_scratch_store
from coinassay.sources.scratch import scratch_path


def recent_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's 24 latest prices, the window used for stablecoin detection."""
    return classify.recent_snapshots(open_tables(spark, data_dir).snapshots())


def detect_stablecoins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coins whose latest prices stay near one dollar, regardless of name or label."""
    return classify.detect_stablecoins(open_tables(spark, data_dir).snapshots())


def classify_coins(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Label regulated coins and detected stablecoins, and return the updated label table."""
    tables = open_tables(spark, data_dir)
    return job.classify(create_scratch_store(tables), tables.regulated(), as_of).labels


def classification_report(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Refresh the labels and return counts of labels, coins per tier and active flags."""
    tables = open_tables(spark, data_dir)
    run = job.classify(create_scratch_store(tables), tables.regulated(), as_of)
    return job.write_classification_report(run, scratch_path(spark, "classification"))[
        "counts"
    ]


def label_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that are outdated or missing given the current regulated list and prices."""
    tables = open_tables(spark, data_dir)
    return classify.label_disagreements(
        tables.snapshots(), tables.labels(), tables.regulated()
    )
