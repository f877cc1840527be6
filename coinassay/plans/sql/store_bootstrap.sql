-- The first two names stand in for the tables that the included statements read.
WITH feed_records AS (${run_records}), price_snapshots AS (
    SELECT * FROM (${valid_records})
    QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_timestamp ORDER BY ingest_seq) = 1
)
SELECT
    coin_id,
    last(symbol ORDER BY ingest_seq) AS symbol,
    last(name ORDER BY ingest_seq) AS name,
    last(image_url ORDER BY ingest_seq) AS image_url,
    min(fetched_at) AS first_seen_at,
    max(fetched_at) AS last_updated_at,
    count(DISTINCT snapshot_timestamp) AS n_snapshots,
    first(price_usd ORDER BY snapshot_timestamp DESC, ingest_seq) AS price_usd,
    CASE
        WHEN coin_id IN (SELECT coin_id FROM regulated_coins) THEN 'TIER_1_CFTC'
        WHEN coin_id IN (SELECT coin_id FROM (${detect_stablecoins})) THEN 'TIER_S_STABLECOIN'
        ELSE 'UNCLASSIFIED'
    END AS tier
FROM (${valid_records})
GROUP BY coin_id
