WITH timeline AS (
    SELECT ingest_seq, coin_id, fetched_at, price_usd FROM (${valid_records})
    UNION
    SELECT NULL, coin_id, snapshot_timestamp, price_usd FROM price_snapshots
)
SELECT
    ingest_seq,
    coin_id,
    fetched_at,
    price_usd AS current_price,
    lag(fetched_at) OVER history AS previous_at,
    lag(price_usd) OVER history AS previous_price,
    current_price / previous_price AS price_ratio
FROM timeline
WINDOW history AS (PARTITION BY coin_id ORDER BY fetched_at, ingest_seq NULLS FIRST)
QUALIFY ingest_seq IS NOT NULL AND previous_price > 0
    AND current_price NOT BETWEEN previous_price / 2 AND previous_price * 2
