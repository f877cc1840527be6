SELECT
    later.coin_id,
    later.snapshot_timestamp,
    later.price_change_pct_24h AS reported_pct,
    (later.price_usd / earlier.price_usd - 1) * 100 AS implied_pct
FROM price_snapshots AS later
JOIN price_snapshots AS earlier
    ON earlier.coin_id = later.coin_id
    AND earlier.snapshot_timestamp = later.snapshot_timestamp - INTERVAL 24 HOUR
WHERE earlier.price_usd > 0 AND abs(reported_pct - implied_pct) > 1
