WITH marked AS (
    SELECT
        *,
        sum(1 - flag_stablecoin_depeg) OVER history AS on_peg_so_far,
        lead(snapshot_timestamp) OVER history AS next_snapshot
    FROM (${rated_snapshots})
    WINDOW history AS (PARTITION BY coin_id ORDER BY snapshot_timestamp)
)
SELECT
    coin_id,
    min(snapshot_timestamp) AS started_at,
    max(snapshot_timestamp) AS last_off_peg_at,
    last(next_snapshot ORDER BY snapshot_timestamp) AS recovered_at,
    count(*) AS n_snapshots,
    first(price_usd ORDER BY abs(price_usd - 1) DESC, snapshot_timestamp) AS worst_price
FROM marked
WHERE flag_stablecoin_depeg
GROUP BY coin_id, on_peg_so_far
