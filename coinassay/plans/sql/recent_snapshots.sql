SELECT
    coin_id,
    snapshot_timestamp,
    price_usd,
    (row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_timestamp DESC))::INTEGER AS rn
FROM price_snapshots
QUALIFY rn <= 24
