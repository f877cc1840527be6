-- The analytics view at the time in the one-row table `clock`, which the including statement names.
-- The sixth character of tier_display is the tier's code: 1, S, 2, 3 or 4.
SELECT
    coin_id,
    symbol,
    name,
    image_url,
    first_seen_at,
    snapshot_timestamp AS latest_snapshot,
    price_usd,
    market_cap,
    volume_24h,
    price_change_pct_24h,
    market_cap_rank,
    circulating_supply,
    n_snapshots,
    min(snapshot_timestamp) OVER history AS first_snapshot,
    min(price_usd) OVER history AS min_price_7d,
    max(price_usd) OVER history AS max_price_7d,
    avg(price_usd) OVER history AS avg_price_7d,
    ifnull(tier, 'UNCLASSIFIED') AS tier,
    classification_source,
    notes AS classification_notes,
    tier_display,
    CASE tier_display[6] WHEN '4' THEN 'red' WHEN '3' THEN 'yellow' ELSE 'green' END AS risk_color,
    turnover_ratio,
    flag_stablecoin_depeg,
    flag_extreme_turnover,
    flag_high_turnover,
    (first_seen_at + INTERVAL 7 DAY > (SELECT as_of FROM clock))::INTEGER AS flag_recent_listing,
    flag_low_history
FROM (${rated_snapshots}) JOIN coins USING (coin_id)
WINDOW history AS (PARTITION BY coin_id)
QUALIFY n_snapshots = count(*) OVER history
