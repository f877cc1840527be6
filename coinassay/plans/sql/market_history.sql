WITH held AS (
    SELECT
        *,
        lead(snapshot_timestamp, 1, TIMESTAMP 'infinity')
            OVER (PARTITION BY coin_id ORDER BY snapshot_timestamp) AS replaced_at
    FROM price_snapshots JOIN coins USING (coin_id)
)
SELECT
    stored_hour AS snapshot_timestamp,
    count(coin_id) AS coin_count,
    count(*) FILTER (held.snapshot_timestamp = stored_hour) AS fresh_coins,
    ifnull(sum(market_cap), 0) AS total_market_cap,
    ifnull(sum(volume_24h), 0) AS total_volume_24h,
    ifnull(100 * sum(market_cap) FILTER (symbol = 'BTC') / nullif(total_market_cap, 0), 0)
        AS btc_dominance
FROM (SELECT DISTINCT snapshot_timestamp AS stored_hour FROM price_snapshots)
LEFT JOIN held ON held.snapshot_timestamp <= stored_hour AND stored_hour < replaced_at
GROUP BY stored_hour
