SELECT * EXCLUDE (ingest_seq, fetched_at, symbol, name, image_url)
FROM (${valid_records}) ANTI JOIN price_snapshots USING (coin_id, snapshot_timestamp)
QUALIFY row_number() OVER (
    PARTITION BY coin_id, snapshot_timestamp ORDER BY fetched_at, ingest_seq
) = 1
