SELECT
    loaded.*,
    count(snapshot_timestamp) AS n_snapshots,
    min(snapshot_timestamp) AS first_snapshot,
    max(snapshot_timestamp) AS last_snapshot
FROM (${coins_upsert}) AS loaded LEFT JOIN (${ingest_backfill}) USING (coin_id)
GROUP BY ALL
