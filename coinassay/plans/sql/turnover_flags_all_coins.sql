SELECT
    coin_id,
    tier,
    turnover_ratio,
    if(volume_24h > 5 * market_cap, 'extreme', 'high') AS severity,
    classification_source IS NULL AS missed_by_view
FROM (${coin_analytics})
WHERE tier <> 'TIER_S_STABLECOIN' AND market_cap > 0 AND volume_24h > 2 * market_cap
