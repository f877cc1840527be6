SELECT
    coin_id,
    snapshot_timestamp::DATE AS "day",
    first(price_usd ORDER BY snapshot_timestamp) AS open_price,
    max(price_usd) AS high_price,
    min(price_usd) AS low_price,
    last(price_usd ORDER BY snapshot_timestamp) AS close_price,
    avg(price_usd) AS avg_price,
    count(*) AS n_snapshots,
    last(market_cap ORDER BY snapshot_timestamp) AS close_market_cap,
    last(volume_24h ORDER BY snapshot_timestamp) AS close_volume_24h
FROM price_snapshots
GROUP BY ALL
