SELECT
    coin_id,
    (row_number() OVER (ORDER BY market_cap DESC, coin_id))::INTEGER AS "position",
    market_cap_rank,
    name,
    symbol,
    price_usd,
    market_cap,
    volume_24h,
    if(market_cap = 0, 0, volume_24h / market_cap) AS turnover
FROM (${latest_global}) JOIN coins USING (coin_id)
QUALIFY "position" <= 10
