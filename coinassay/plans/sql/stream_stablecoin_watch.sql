SELECT
    coin_id,
    count(*) AS n_snapshots,
    max(snapshot_timestamp) AS latest_snapshot,
    min(price_usd) AS min_price,
    max(price_usd) AS max_price,
    avg(price_usd) AS avg_price,
    n_snapshots >= 3 AND min_price >= 0.95 AND max_price <= 1.05
        AND avg_price BETWEEN 0.97 AND 1.03 AS is_stable
FROM (${recent_snapshots})
GROUP BY coin_id
