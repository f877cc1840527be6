SELECT
    coin_id,
    latest.price_usd,
    price_change_pct_24h,
    tier_display,
    max(history.price_usd) AS high_7d,
    min(history.price_usd) AS low_7d,
    avg(history.price_usd) AS avg_7d,
    count(history.price_usd) AS snapshots_7d
FROM (${coin_analytics}) AS latest LEFT JOIN (${coin_history}) AS history USING (coin_id)
GROUP BY ALL
