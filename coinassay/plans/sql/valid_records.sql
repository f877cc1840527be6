-- The feed records that have an id, a price and a cap, under the store's column names.
-- DuckDB's upper() maps one character to one, so those that expand are replaced first.
SELECT
    ingest_seq,
    fetched_at,
    id AS coin_id,
    upper(replace(replace(coalesce(symbol, ''), 'ß', 'ss'), 'ﬁ', 'fi')) AS symbol,
    name,
    image AS image_url,
    date_trunc('hour', fetched_at) AS snapshot_timestamp,
    current_price AS price_usd,
    market_cap,
    total_volume AS volume_24h,
    price_change_percentage_24h AS price_change_pct_24h,
    circulating_supply,
    market_cap_rank
FROM feed_records
WHERE id <> '' AND current_price IS NOT NULL AND market_cap IS NOT NULL
