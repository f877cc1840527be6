SELECT
    coin_id,
    row_number() OVER (ORDER BY market_cap_rank NULLS FIRST, coin_id) AS "position",
    symbol,
    name,
    market_cap,
    volume_24h,
    market_cap_rank,
    volume_24h / market_cap AS turnover
FROM (${latest_global}) JOIN coins USING (coin_id)
WHERE market_cap > 0 AND volume_24h > market_cap
