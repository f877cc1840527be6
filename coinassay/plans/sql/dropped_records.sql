SELECT
    ingest_seq,
    fetched_at,
    id,
    CASE
        WHEN coalesce(id, '') = '' THEN 'missing_id'
        WHEN current_price IS NULL THEN 'missing_price'
        WHEN market_cap IS NULL THEN 'missing_cap'
    END AS reason
FROM feed_records
WHERE reason IS NOT NULL
