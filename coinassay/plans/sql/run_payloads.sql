-- Each run's first accepted response.
SELECT run_id, payload_id, n_records
FROM (${payload_validate})
WHERE verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY attempt, payload_id) = 1
