WITH rated AS (
    SELECT
        *,
        count(*) FILTER (turnover_level = 0) OVER (PARTITION BY coin_id ORDER BY snapshot_timestamp)
            AS calm_so_far
    FROM (${rated_snapshots})
    WHERE NOT is_stablecoin AND turnover_ratio IS NOT NULL
), streaks AS (
    SELECT
        *,
        count(*) FILTER (turnover_level > 0) OVER (PARTITION BY coin_id, calm_so_far) AS streak
    FROM rated
)
SELECT
    coin_id,
    count(*) AS n_rated,
    count(*) FILTER (turnover_level = 1) AS n_high,
    count(*) FILTER (turnover_level = 2) AS n_extreme,
    (n_high + n_extreme) / n_rated AS flagged_share,
    max(streak) AS longest_streak,
    max(turnover_ratio) AS max_turnover
FROM streaks
GROUP BY coin_id
HAVING max(turnover_level) > 0
