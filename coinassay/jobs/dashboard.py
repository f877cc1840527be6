"""Dashboard refresh job. Builds all dashboard datasets from one consistent read of the store."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.functions.times import utc_now
from coinassay.jobs.publish import write_release
from coinassay.operators import reports
from coinassay.operators.analytics import coin_analytics
from coinassay.session import run_concurrently
from coinassay.sources.scratch import stage_to_scratch
from coinassay.sources.tables import MarketData


def refresh_dashboard(
    data: MarketData,
    folder: str,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Write all dashboard datasets as one release in `folder` and return them by name.

    The store's files are listed once, so a concurrent load is excluded from all datasets instead
    of appearing in only some. The analytics view is computed once and reused.
    """
    as_of = as_of or utc_now()
    # List snapshots before coins: loads write snapshots last, so every referenced coin exists.
    snapshots = data.snapshots()
    analytics_df = stage_to_scratch(
        coin_analytics(data.coins(), snapshots, data.labels(), as_of, rules),
        "analytics",
    )
    ranked_report_tasks = [
        partial(reports.peg_status, analytics_df, rules),
        partial(reports.coin_options, analytics_df),
        partial(reports.browse_by_tier, analytics_df),
    ]
    peg_status, coin_options, browse_by_tier = run_concurrently(
        data.spark, ranked_report_tasks
    )
    return write_release(
        folder,
        {
            "headline": reports.headline(analytics_df, rules),
            "tier_counts": reports.tier_counts(analytics_df),
            "flag_counts": reports.flag_table(analytics_df, rules),
            "top_by_rank": reports.top_by_rank(analytics_df),
            "peg_status": peg_status,
            "coin_options": coin_options,
            "browse_by_tier": browse_by_tier,
            "coin_history": reports.coin_history(snapshots, as_of, rules),
        },
    )
