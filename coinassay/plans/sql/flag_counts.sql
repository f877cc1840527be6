WITH analytics AS (${coin_analytics}), counts (flag, place, n_coins) AS (
    SELECT 'flag_stablecoin_depeg', 1, count(*) FROM analytics WHERE flag_stablecoin_depeg
    UNION ALL SELECT 'flag_extreme_turnover', 2, count(*) FROM analytics WHERE flag_extreme_turnover
    UNION ALL SELECT 'flag_high_turnover', 3, count(*) FROM analytics WHERE flag_high_turnover
    UNION ALL SELECT 'flag_recent_listing', 4, count(*) FROM analytics WHERE flag_recent_listing
    UNION ALL SELECT 'flag_low_history', 5, count(*) FROM analytics WHERE flag_low_history
)
SELECT flag, place AS "position", n_coins, (sum(n_coins) OVER ())::BIGINT AS total_flags
FROM counts
