SELECT
    coin_id,
    snapshot_timestamp,
    price_usd,
    median(price_usd) OVER earlier AS baseline_price,
    price_usd / baseline_price AS price_ratio
FROM price_snapshots
WINDOW earlier AS (
    PARTITION BY coin_id ORDER BY snapshot_timestamp ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER earlier >= 3 AND baseline_price > 0
    AND price_usd NOT BETWEEN baseline_price / 2 AND baseline_price * 2
