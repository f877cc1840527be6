WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('hour', min(run_at)), max(run_at), INTERVAL 1 HOUR))
        AS hour_start
    FROM run_log
), hours AS (
    SELECT
        hour_start,
        count(run_id) AS n_runs,
        count(*) FILTER (status = 'success') AS n_good,
        sum(n_good) OVER (ORDER BY hour_start) AS good_so_far
    FROM calendar LEFT JOIN run_log ON date_trunc('hour', run_at) = hour_start
    GROUP BY hour_start
)
SELECT
    min(hour_start) AS first_hour,
    max(hour_start) AS last_hour,
    count(*) AS n_hours,
    sum(n_runs)::BIGINT AS failed_runs,
    count(*) FILTER (n_runs = 0) AS silent_hours
FROM hours
WHERE n_good = 0
GROUP BY good_so_far
