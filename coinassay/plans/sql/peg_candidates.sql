SELECT
    coin_id,
    row_number() OVER (ORDER BY market_cap_rank NULLS FIRST, coin_id) AS "position",
    symbol,
    name,
    price_usd,
    market_cap_rank
FROM (${latest_global}) JOIN coins USING (coin_id)
WHERE price_usd BETWEEN 0.95 AND 1.05
