SELECT
    coin_id,
    snapshot_timestamp,
    count(DISTINCT ingest_seq) AS n_quotes,
    first(price_usd ORDER BY fetched_at, ingest_seq) AS first_price,
    last(price_usd ORDER BY fetched_at, ingest_seq) AS last_price,
    min(price_usd) AS min_price,
    max(price_usd) AS max_price,
    if(first_price > 0, (max_price - min_price) / first_price * 100, NULL) AS spread_pct
FROM (${valid_records})
GROUP BY coin_id, snapshot_timestamp
HAVING count(DISTINCT price_usd) > 1
