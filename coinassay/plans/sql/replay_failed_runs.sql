WITH failed AS (
    SELECT run_id FROM run_log WHERE status = 'failed'
), inserted AS (
    SELECT run_id
    FROM (${run_records})
    SEMI JOIN failed USING (run_id)
    ANTI JOIN price_snapshots ON id = coin_id AND fetch_hour = snapshot_timestamp
    WHERE ok
    QUALIFY row_number() OVER (PARTITION BY id, fetch_hour ORDER BY ingest_seq) = 1
)
SELECT
    run_id,
    CASE
        WHEN payload_id IS NOT NULL THEN 'replayed'
        WHEN run_id IN (SELECT run_id FROM feed_payloads) THEN 'rejected'
        ELSE 'no_payload'
    END AS outcome,
    payload_id,
    (SELECT count(*) FROM inserted WHERE inserted.run_id = failed.run_id) AS rows_inserted
FROM failed LEFT JOIN (${run_payloads}) USING (run_id)
