"""Audit job. Accesses the store read-only."""

from pyspark.sql import DataFrame

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.jobs.publish import write_release
from coinassay.operators import audit
from coinassay.schemas import SNAPSHOT_DATE_COL
from coinassay.sources.scratch import materialize
from coinassay.sources.tables import MarketData


def audit_store(
    data: MarketData, folder: str, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Write the store's summary, column inventory and three screens as one release in `folder`."""
    snapshots = data.snapshots()
    coins = data.coins()
    labels = data.labels()
    tables = {
        "coins": coins,
        "price_snapshots": snapshots.drop(SNAPSHOT_DATE_COL),
        "coin_classifications": labels,
        "run_log": data.runs(),
    }
    listing_df = materialize(audit.latest_listing(coins, data.newest_snapshots()))
    return write_release(
        folder,
        {
            "summary": audit.audit_summary(coins, snapshots, labels, listing_df, rules),
            "inventory": audit.list_columns(tables),
            "top_by_market_cap": audit.top_by_market_cap(listing_df),
            **audit.screen_previews(listing_df, rules),
        },
    )
