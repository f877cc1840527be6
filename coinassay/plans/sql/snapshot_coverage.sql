SELECT
    count(*) AS snapshot_rows,
    count(DISTINCT snapshot_timestamp) AS distinct_hours,
    min(snapshot_timestamp) AS first_snapshot,
    max(snapshot_timestamp) AS last_snapshot
FROM price_snapshots
