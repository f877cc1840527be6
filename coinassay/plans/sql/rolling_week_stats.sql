SELECT
    coin_id,
    snapshot_timestamp,
    max(price_usd) OVER last_week AS high_7d,
    min(price_usd) OVER last_week AS low_7d,
    avg(price_usd) OVER last_week AS avg_7d,
    count(*) OVER last_week AS snapshots_7d
FROM price_snapshots
WINDOW last_week AS (
    PARTITION BY coin_id ORDER BY snapshot_timestamp RANGE INTERVAL 168 HOUR PRECEDING
)
