WITH priced AS (
    SELECT *, max(price_usd) OVER (PARTITION BY coin_id ORDER BY snapshot_timestamp) AS peak
    FROM price_snapshots
    WHERE price_usd > 0
)
SELECT
    later.coin_id,
    count(earlier.price_usd) AS n_returns,
    stddev_samp(ln(later.price_usd / earlier.price_usd)) AS volatility,
    max(1 - later.price_usd / later.peak) AS max_drawdown,
    n_returns >= 24 AS reliable
FROM priced AS later
LEFT JOIN priced AS earlier
    ON earlier.coin_id = later.coin_id
    AND earlier.snapshot_timestamp = later.snapshot_timestamp - INTERVAL 1 HOUR
GROUP BY later.coin_id
