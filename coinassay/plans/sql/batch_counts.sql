WITH marked AS (
    SELECT *, coalesce(id <> '', false) AND current_price + market_cap IS NOT NULL AS ok
    FROM feed_records
)
SELECT
    date_trunc('hour', fetched_at) AS snapshot_timestamp,
    count(*) AS fetched,
    count(*) FILTER (ok) AS cleaned,
    count(*) FILTER (NOT ok) AS dropped,
    count(DISTINCT id) FILTER (ok) AS distinct_coins
FROM marked
GROUP BY 1
