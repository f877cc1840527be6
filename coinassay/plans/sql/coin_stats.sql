SELECT DISTINCT
    coin_id,
    count(*) OVER history AS n_snapshots,
    min(snapshot_timestamp) OVER history AS first_snapshot,
    max(snapshot_timestamp) OVER history AS last_snapshot,
    min(price_usd) OVER history AS min_price,
    max(price_usd) OVER history AS max_price,
    avg(price_usd) OVER history AS avg_price
FROM price_snapshots
WINDOW history AS (PARTITION BY coin_id)
