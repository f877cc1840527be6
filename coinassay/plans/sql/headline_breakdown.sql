SELECT
    CASE
        WHEN latest_snapshot < TIMESTAMP '2026-04-14' THEN 'stale'
        WHEN market_cap <= 0 OR abs(price_usd * circulating_supply - market_cap) / market_cap > 0.05
            THEN 'implausible_cap'
        WHEN flag_stablecoin_depeg THEN 'off_peg'
        WHEN tier <> 'TIER_S_STABLECOIN' AND volume_24h > 2 * market_cap THEN 'suspect_volume'
        WHEN flag_recent_listing OR flag_low_history THEN 'thin_history'
        ELSE 'none'
    END AS concern,
    count(*) AS n_coins,
    sum(market_cap) AS market_cap,
    ifnull(sum(volume_24h), 0) AS volume_24h
FROM (${coin_analytics})
GROUP BY 1
