WITH runs AS (
    SELECT
        *,
        n_snapshots = count(*) OVER (PARTITION BY coin_id) AS is_newest,
        n_snapshots - row_number() OVER (PARTITION BY coin_id, price_usd ORDER BY n_snapshots)
            AS others_before
    FROM (${rated_snapshots})
    WHERE NOT is_stablecoin
)
SELECT
    coin_id,
    min(snapshot_timestamp) AS frozen_from,
    max(snapshot_timestamp) AS frozen_to,
    count(*) AS n_snapshots,
    price_usd,
    bool_or(is_newest) AS ongoing
FROM runs
GROUP BY coin_id, price_usd, others_before
HAVING count(*) >= 3
