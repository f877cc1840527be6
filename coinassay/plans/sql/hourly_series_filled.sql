SELECT coin_id, series_hour, price_usd, market_cap, volume_24h, age_hours::INTEGER AS age_hours
FROM (${coin_hours})
WHERE age_hours < 24
