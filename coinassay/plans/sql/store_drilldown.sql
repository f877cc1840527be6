-- Each name stands in for the stored table, as it is after the load, in the statements below it.
WITH loaded_coins AS (${coins_upsert}), loaded_snapshots AS (${ingest_backfill}),
scored AS (
    WITH coins AS (FROM loaded_coins), price_snapshots AS (FROM loaded_snapshots)
    SELECT * FROM (${coin_analytics})
), selected AS (
    SELECT 1 AS request, TIMESTAMP '2026-04-25' AS as_of, * FROM scored
    WHERE regexp_matches(name, '^wrapped|dollar', 'i')
        OR regexp_matches(symbol, '^wrapped|dollar', 'i')
    UNION ALL
    SELECT 2, TIMESTAMP '2026-05-01 12:30:00', * FROM scored WHERE tier_display = 'Tier 3: Mid-cap'
    UNION ALL
    SELECT 3, TIMESTAMP '2026-04-20', * FROM scored WHERE coin_id = 'brightcairn'
)
SELECT
    request,
    selected.coin_id,
    count(snapshot_timestamp) OVER (
        PARTITION BY request, selected.coin_id ORDER BY snapshot_timestamp
    )::INTEGER AS "position",
    symbol,
    name,
    tier_display,
    concat_ws(
        ', ',
        if(flag_stablecoin_depeg, 'Off-peg', NULL),
        if(flag_extreme_turnover, 'Extreme vol', NULL),
        if(flag_high_turnover, 'High vol', NULL),
        if(first_seen_at + INTERVAL 7 DAY > as_of, 'New', NULL),
        if(flag_low_history, 'Low history', NULL)
    ) AS flags,
    snapshot_timestamp,
    recent.price_usd,
    recent.volume_24h,
    recent.market_cap
FROM selected LEFT JOIN loaded_snapshots AS recent
    ON recent.coin_id = selected.coin_id AND snapshot_timestamp >= as_of - INTERVAL 168 HOUR
