WITH tested AS (
    SELECT
        coin_id,
        snapshot_timestamp,
        list(price_usd) OVER (PARTITION BY coin_id ORDER BY snapshot_timestamp ROWS 23 PRECEDING)
            AS prices,
        len(prices) >= 3 AND list_min(prices) >= 0.95 AND list_max(prices) <= 1.05
            AND list_avg(prices) BETWEEN 0.97 AND 1.03 AS passes
    FROM price_snapshots
), followed AS (
    SELECT *, lag(passes) OVER (PARTITION BY coin_id ORDER BY snapshot_timestamp) AS passed_before
    FROM tested
)
SELECT
    coin_id,
    min(snapshot_timestamp) FILTER (passes) AS first_detected_at,
    max(snapshot_timestamp) FILTER (passes) AS last_detected_at,
    count(*) FILTER (passes) AS n_passed,
    count(*) FILTER (passed_before AND NOT passes) AS n_lapses,
    arg_max(passes, snapshot_timestamp) AS passes_now
FROM followed
GROUP BY coin_id
HAVING bool_or(passes)
