"""The analytics view in Spark SQL, since a catalog can only store a view as SQL text.

It produces the same result and query plan as `analytics.coin_analytics`.
"""

from datetime import datetime

from coinassay.config import Rules
from coinassay.functions.text import sql_string_literal
from coinassay.functions.tiers import REGULATED, STABLECOIN, TIERS, UNCLASSIFIED
from coinassay.functions.times import as_of_sql
from coinassay.operators.analytics import ANALYTICS_COLUMNS
from coinassay.schemas import SNAPSHOT_VALUE_COLS


def analytics_sql(database: str, as_of: datetime | None, rules: Rules) -> str:
    """Return the view's SQL over the tables in `database`, using query time if `as_of` is None."""
    latest_value_exprs = ", ".join(
        f"max_by({name}, snapshot_timestamp) AS {name}" for name in SNAPSHOT_VALUE_COLS
    )
    display_literals = ", ".join(sql_string_literal(tier.display) for tier in TIERS)
    color_literals = ", ".join(sql_string_literal(tier.risk_color) for tier in TIERS)
    return f"""
WITH summaries AS (
    SELECT coin_id, max(snapshot_timestamp) AS latest_snapshot, {latest_value_exprs},
           count(*) AS n_snapshots, min(snapshot_timestamp) AS first_snapshot,
           min(price_usd) AS min_price_7d, max(price_usd) AS max_price_7d,
           avg(price_usd) AS avg_price_7d
    FROM {database}.price_snapshots
    GROUP BY coin_id
), known AS (
    SELECT * EXCEPT (tier), tier AS label, notes AS classification_notes,
           CASE WHEN tier = '{REGULATED}' THEN 0
                WHEN tier = '{STABLECOIN}' THEN 1
                WHEN market_cap_rank <= {rules.large_cap_rank} THEN 2
                WHEN market_cap_rank <= {rules.mid_cap_rank} THEN 3
                ELSE 4 END AS level,
           market_cap > 0 AND coalesce(tier <> '{STABLECOIN}', {rules.flag_unlabelled_turnover})
               AS turnover_counts,
           volume_24h > market_cap * {rules.extreme_turnover}D AS is_extreme,
           volume_24h > market_cap * {rules.high_turnover}D AS is_high
    FROM summaries
    JOIN {database}.coins USING (coin_id)
    LEFT JOIN {database}.coin_classifications USING (coin_id)
), scored AS (
    SELECT *, coalesce(label, '{UNCLASSIFIED}') AS tier,
           array({display_literals})[level] AS tier_display,
           array({color_literals})[level] AS risk_color,
           CASE WHEN market_cap > 0 THEN volume_24h / market_cap END AS turnover_ratio,
           if(label = '{STABLECOIN}'
              AND abs(price_usd - {rules.peg_price}D) > {rules.depeg_distance}D, 1, 0)
               AS flag_stablecoin_depeg,
           if(turnover_counts AND is_extreme, 1, 0) AS flag_extreme_turnover,
           if(turnover_counts AND is_high AND NOT is_extreme, 1, 0) AS flag_high_turnover,
           if(first_seen_at > {as_of_sql(as_of)} - INTERVAL {rules.recent_listing_days} DAYS, 1, 0)
               AS flag_recent_listing,
           if(n_snapshots < {rules.low_history_snapshots}, 1, 0) AS flag_low_history
    FROM known
)
SELECT {", ".join(ANALYTICS_COLUMNS)} FROM scored
"""
