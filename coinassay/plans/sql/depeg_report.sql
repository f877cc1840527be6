SELECT
    coin_id,
    row_number() OVER (ORDER BY abs(price_usd - 1) DESC, coin_id) AS "position",
    symbol,
    name,
    price_usd,
    abs(price_usd - 1) * 100 AS off_peg_pct
FROM (${coin_analytics})
WHERE flag_stablecoin_depeg
