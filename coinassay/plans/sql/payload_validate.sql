SELECT DISTINCT
    payload_id,
    run_id,
    attempt,
    CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
        WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
        WHEN json_array_length(body) = 0 THEN 'empty'
        ELSE 'accepted'
    END AS verdict,
    CASE WHEN verdict = 'accepted' THEN json_array_length(body) ELSE 0 END::INTEGER AS n_records
FROM feed_payloads
