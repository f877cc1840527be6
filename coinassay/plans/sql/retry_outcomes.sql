WITH attempts AS (
    SELECT
        run_id,
        attempt,
        verdict = 'accepted' AS usable,
        epoch(fetched_at - min(fetched_at) OVER (PARTITION BY run_id)) AS waited
    FROM (${payload_validate}) JOIN feed_payloads USING (payload_id, run_id, attempt)
), deciding AS (
    SELECT *
    FROM attempts
    QUALIFY row_number() OVER (
        PARTITION BY run_id ORDER BY usable DESC, if(usable, attempt, -attempt), waited
    ) = 1
)
SELECT
    attempt,
    count(*) FILTER (usable) AS runs_rescued,
    count(*) FILTER (NOT usable) AS runs_given_up,
    avg(waited) FILTER (usable) AS wait_seconds
FROM deciding
GROUP BY attempt
