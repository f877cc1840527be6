SELECT
    screen,
    "position"::INTEGER AS "position",
    coin_id,
    symbol,
    market_cap_rank,
    count(*) OVER (PARTITION BY screen) AS total,
    greatest(total - shown, 0) AS remaining
FROM (
    SELECT 'peg_candidates' AS screen, 30 AS shown, * FROM (${peg_candidates})
    UNION ALL BY NAME
    SELECT 'suspicious_volume' AS screen, 20 AS shown, * FROM (${suspicious_volume})
)
QUALIFY "position" <= shown
