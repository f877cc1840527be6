SELECT
    coin_id,
    (row_number() OVER (ORDER BY market_cap_rank NULLS LAST, coin_id))::INTEGER AS "position",
    market_cap_rank,
    symbol,
    name,
    market_cap,
    market_cap / 1e9 AS mcap_b,
    tier_display
FROM (${coin_analytics})
QUALIFY "position" <= 10
