SELECT
    coin_id,
    min(series_hour) AS gap_start,
    max(series_hour) AS gap_end,
    count(*) AS missing_hours,
    count(*) - count(stored_hour) AS outage_hours
FROM (${coin_hours})
LEFT JOIN (SELECT DISTINCT snapshot_timestamp AS stored_hour FROM price_snapshots)
    ON stored_hour = series_hour
WHERE age_hours > 0
GROUP BY coin_id, snapshot_timestamp
