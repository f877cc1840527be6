-- Every hour from a coin's first snapshot to its last, with its newest snapshot up to then.
WITH grid AS (
    SELECT
        coin_id,
        unnest(generate_series(min(snapshot_timestamp), max(snapshot_timestamp), INTERVAL 1 HOUR))
            AS series_hour
    FROM price_snapshots
    GROUP BY coin_id
)
SELECT known.*, series_hour, date_diff('hour', snapshot_timestamp, series_hour) AS age_hours
FROM grid ASOF JOIN price_snapshots AS known
    ON grid.coin_id = known.coin_id AND series_hour >= snapshot_timestamp
