WITH placed AS (
    SELECT
        time_bucket(INTERVAL 6 HOUR, fetched_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
        coalesce(id <> '', false) AND current_price + market_cap IS NOT NULL AS ok,
        total_volume
    FROM feed_records
)
SELECT
    window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    count(*) AS fetched,
    count(*) FILTER (NOT ok) AS dropped,
    count(*) FILTER (ok AND total_volume IS NULL) AS missing_volume,
    dropped / fetched AS dropped_share
FROM placed
GROUP BY window_start
