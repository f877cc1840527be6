WITH records AS (${run_records}), inserted AS (
    SELECT run_id
    FROM records ANTI JOIN price_snapshots ON id = coin_id AND fetch_hour = snapshot_timestamp
    WHERE ok
    QUALIFY row_number() OVER (PARTITION BY id, fetch_hour ORDER BY ingest_seq) = 1
), last_attempts AS (
    SELECT
        verdicts.run_id,
        CASE verdict
            WHEN 'no_response' THEN 'ConnectionError: no response from the provider'
            WHEN 'http_error' THEN 'HTTPError: the provider answered with status ' || http_status
            WHEN 'malformed' THEN 'JSONDecodeError: the body is not well-formed JSON'
            WHEN 'not_array' THEN 'ValueError: the body is not a JSON array'
            WHEN 'empty' THEN 'ValueError: the listing is empty'
        END AS problem
    FROM (${payload_validate}) AS verdicts JOIN feed_payloads USING (payload_id, run_id, attempt)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY attempt DESC, payload_id DESC) = 1
)
SELECT
    run_id,
    CASE WHEN count(ok) > 0 THEN 'success' ELSE 'failed' END AS status,
    min(fetch_hour) AS snapshot_timestamp,
    count(ok) AS fetched,
    count(*) FILTER (NOT ok) AS dropped,
    count(*) FILTER (ok) AS coins_affected,
    (SELECT count(*) FROM inserted WHERE inserted.run_id = last_attempts.run_id) AS rows_inserted,
    CASE WHEN count(ok) = 0 THEN min(problem) END AS error_message
FROM last_attempts LEFT JOIN records USING (run_id)
GROUP BY run_id
