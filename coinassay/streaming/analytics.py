"""Streaming updates to the analytics table as snapshots arrive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.operators.analytics import score_coins, summarize_coins
from coinassay.sources.tables import MarketData
from coinassay.streaming.sinks import StreamRunner, replace_table


def start_analytics(
    snapshots: DataFrame,
    data: MarketData,
    folder: str,
    run: StreamRunner,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a query that rewrites the analytics table in `folder` after every micro-batch.

    The state holds one row per coin. Snapshots may arrive out of order, but must come from the
    snapshot table, one per coin and hour. Only coins with new snapshots are emitted and upserted
    into the summary table in `summary_folder`. All coins are then rescored from that table against
    the current coins and labels in `data`, since a new label or elapsed time can affect any coin.
    """

    def write_scores(summaries_df: DataFrame) -> None:
        replace_table(
            score_coins(data.coins(), summaries_df, data.labels(), as_of, rules), folder
        )

    summaries_df = summarize_coins(snapshots)
    return run.upsert_into(
        summaries_df, summary_folder(folder), ["coin_id"], then=write_scores
    )


def summary_folder(folder: str) -> str:
    """Return the path of the summary table that backs the analytics table in `folder`."""
    return f"{folder}/summaries"
