SELECT
    coin_id,
    row_number() OVER (ORDER BY market_cap_rank NULLS LAST, coin_id) AS "position",
    symbol,
    name,
    market_cap_rank,
    '#' || market_cap_rank || ' ' || name || ' (' || symbol || ')' AS label
FROM (${coin_analytics})
