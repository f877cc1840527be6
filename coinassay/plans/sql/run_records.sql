-- The records of those responses, numbered in the order in which they are applied.
SELECT
    row_number() OVER (ORDER BY fetched_at, payload_id, "position") AS ingest_seq,
    coalesce(id <> '', false) AND current_price + market_cap IS NOT NULL AS ok,
    date_trunc('hour', fetched_at) AS fetch_hour,
    *
FROM (${feed_scan}) JOIN (${run_payloads}) USING (payload_id)
