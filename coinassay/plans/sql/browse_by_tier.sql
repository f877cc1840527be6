-- The sixth character of tier_display is the tier's code: 1, S, 2, 3 or 4.
SELECT
    coin_id,
    tier_display,
    strpos('1S234', tier_display[6])::INTEGER AS tier_order,
    count(*) OVER (PARTITION BY tier_display) AS tier_size,
    row_number() OVER (PARTITION BY tier_display ORDER BY market_cap_rank NULLS LAST, coin_id)
        AS "position",
    market_cap_rank,
    symbol,
    name,
    price_usd,
    price_change_pct_24h,
    market_cap,
    volume_24h,
    turnover_ratio,
    concat_ws(
        ', ',
        if(flag_stablecoin_depeg, 'Off-peg', NULL),
        if(flag_extreme_turnover, 'Extreme vol', NULL),
        if(flag_high_turnover, 'High vol', NULL),
        if(flag_recent_listing, 'New', NULL),
        if(flag_low_history, 'Low history', NULL)
    ) AS flags
FROM (${coin_analytics})
