SELECT
    coin_id,
    count(*) AS n_snapshots,
    count(*) FILTER (added) AS n_added,
    min(snapshot_timestamp) AS first_snapshot,
    max(snapshot_timestamp) AS last_snapshot,
    min(price_usd) AS min_price,
    max(price_usd) AS max_price,
    avg(price_usd) AS avg_price,
    arg_max(price_usd, snapshot_timestamp) AS latest_price
FROM (
    SELECT *, false AS added FROM price_snapshots
    UNION ALL
    SELECT *, true FROM (${snapshots_insert_new})
)
GROUP BY coin_id
