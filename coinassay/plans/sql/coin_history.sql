SELECT
    coin_id,
    snapshot_timestamp,
    (row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_timestamp))::INTEGER AS "position",
    price_usd,
    volume_24h,
    market_cap
FROM price_snapshots
WHERE snapshot_timestamp >= TIMESTAMP '2026-04-08'
