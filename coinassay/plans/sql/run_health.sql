WITH errors AS (
    SELECT run_at::DATE AS "day", split_part(error_message, ':', 1) AS error_type, count(*) AS n
    FROM run_log
    WHERE status <> 'success' AND error_message IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT
        run_at::DATE AS "day",
        count(*) AS n_runs,
        count(*) FILTER (status <> 'success') AS n_failed,
        sum(rows_inserted)::BIGINT AS rows_inserted,
        quantile_cont(duration_seconds, 0.5) AS median_seconds,
        quantile_cont(duration_seconds, 0.95) AS p95_seconds
    FROM run_log
    GROUP BY 1
)
SELECT days.*, first(error_type ORDER BY n DESC, error_type) AS top_error_type
FROM days LEFT JOIN errors USING ("day")
GROUP BY ALL
