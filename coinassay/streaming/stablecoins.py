"""Streaming stablecoin monitoring: depeg alerts and continuous stablecoin detection."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.functions.numbers import total
from coinassay.functions.peg import is_off_peg, peg_deviation_pct
from coinassay.functions.times import day_of
from coinassay.operators.classify import (
    evaluate_price_windows,
    merge_price_windows,
    price_windows,
    stablecoin_ids,
)
from coinassay.operators.records import clean_records
from coinassay.session import get_shuffle_partitions
from coinassay.streaming.dedup import deduplicate_before_shuffle
from coinassay.streaming.sinks import StreamRunner

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 64
# Sized so that a hot key with a third of the feed yields about one average task's load per salt.
_PARTITIONS_PER_SALT = 3


def depeg_alerts(
    records: DataFrame,
    labels: DataFrame,
    rules: Rules = DEFAULT_RULES,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return one alert per labelled stablecoin and hour with an off-peg quote.

    Only those quotes enter the state store, so state grows with incidents, not feed volume.
    """
    price = F.col("price_usd")
    off_peg = (
        clean_records(records)
        .filter(is_off_peg(price, rules))
        .withColumnRenamed("snapshot_timestamp", "alert_hour")
        .select("coin_id", "alert_hour", "ingest_seq", "fetched_at", price)
    )
    return (
        _filter_quotes_by_coin_ids(off_peg, stablecoin_ids(labels), broadcast_bytes)
        .dropDuplicates(["ingest_seq"])
        .groupBy("coin_id", "alert_hour")
        .agg(
            F.count("*").alias("n_quotes"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max(F.abs(peg_deviation_pct(price, rules))).alias("max_off_peg_pct"),
        )
    )


def start_depeg_alerts(
    records: DataFrame,
    labels: DataFrame,
    folder: str,
    run: StreamRunner,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a query that upserts `depeg_alerts` into `folder`. Restart it to pick up new labels."""
    alerts = depeg_alerts(records, labels, rules)
    day = day_of(F.col("alert_hour"))
    return run.upsert_into(alerts, folder, ["coin_id", "alert_hour"], part=day)


def start_stablecoin_watch(
    snapshots: DataFrame, folder: str, run: StreamRunner, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain a table in `folder` with each coin's latest prices and stablecoin classification.

    The table also serves as the streaming state and is bounded per coin. Snapshots may arrive out
    of order, and replayed snapshots (after a restart, for example) are counted once.
    """

    def update_windows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return evaluate_price_windows(
            merge_price_windows(existing, incoming, rules), rules
        )

    return run.merge_into(
        snapshots, folder, update_windows, reduce=partial(price_windows, rules=rules)
    )


def _filter_quotes_by_coin_ids(
    quotes: DataFrame, coin_ids: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Filter quotes to the given coins, reducing duplicates before the first shuffle.

    Stateful streams have no adaptive skew handling, so ids too large to broadcast use a salted
    join to spread hot keys across partitions.
    """
    (estimated_bytes,) = coin_ids.agg(
        total(F.octet_length("coin_id") + _ROW_OVERHEAD_BYTES)
    ).first()
    if estimated_bytes <= broadcast_bytes:
        matched_quotes = quotes.join(F.broadcast(coin_ids), "coin_id", "left_semi")
        return deduplicate_before_shuffle(matched_quotes, ["ingest_seq"])
    num_salts = max(
        2, get_shuffle_partitions(coin_ids.sparkSession) // _PARTITIONS_PER_SALT
    )
    salt = F.pmod(F.hash("ingest_seq"), F.lit(num_salts))
    salted_ids = coin_ids.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted_quotes = deduplicate_before_shuffle(quotes, ["ingest_seq"]).withColumn(
        "salt", salt
    )
    return salted_quotes.join(
        salted_ids.hint("merge"), ["coin_id", "salt"], "left_semi"
    ).drop("salt")
