WITH checked AS (
    SELECT *, abs(price_usd * circulating_supply - market_cap) / market_cap AS gap
    FROM price_snapshots
    WHERE market_cap > 0
)
SELECT
    coin_id,
    count(gap) AS n_checked,
    count(*) FILTER (gap > 0.05) AS n_mismatched,
    max(gap) AS max_error,
    max(snapshot_timestamp) FILTER (gap > 0.05) AS last_mismatch_at
FROM checked
GROUP BY coin_id
HAVING max_error > 0.05
