SELECT
    coin_id,
    row_number() OVER (ORDER BY market_cap_rank NULLS LAST, coin_id) AS "position",
    symbol,
    name,
    price_usd,
    market_cap,
    market_cap_rank,
    (price_usd - 1) * 100 AS deviation_pct,
    CASE
        WHEN abs(deviation_pct) <= 1 THEN 'Healthy'
        WHEN abs(deviation_pct) <= 3 THEN 'Drift'
        ELSE 'Off-peg'
    END AS status
FROM (${coin_analytics})
WHERE tier = 'TIER_S_STABLECOIN'
