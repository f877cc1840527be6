SELECT
    symbol,
    count(*) AS n_coins,
    sum(market_cap) AS market_cap,
    ifnull(100 * sum(market_cap) / nullif(sum(sum(market_cap)) OVER (), 0), 0) AS dominance_pct
FROM (${coin_analytics})
GROUP BY symbol
