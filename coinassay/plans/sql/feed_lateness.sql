WITH landed AS (
    SELECT *, max(snapshot_timestamp) OVER (ORDER BY ingest_seq) AS frontier
    FROM (${valid_records})
), delays AS (
    SELECT min(date_diff('hour', snapshot_timestamp, frontier)) AS delay
    FROM landed
    GROUP BY coin_id, snapshot_timestamp
)
SELECT
    lateness_hours,
    count(*) FILTER (delay >= lateness_hours) AS late_snapshots,
    late_snapshots / count(*) AS late_share
FROM (SELECT delay, unnest([1, 6, 24, 72, 168]) AS lateness_hours FROM delays)
GROUP BY lateness_hours
