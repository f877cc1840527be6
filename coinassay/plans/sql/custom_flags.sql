SELECT
    coin_id,
    if(latest_snapshot < TIMESTAMP '2026-04-14', 1, 0) AS flag_stale,
    if(abs(price_change_pct_24h) > 10, 1, 0) AS flag_big_move,
    if(turnover_ratio < 0.01, 1, 0) AS flag_illiquid,
    flag_stale + flag_big_move + flag_illiquid + flag_stablecoin_depeg + flag_extreme_turnover
        + flag_high_turnover + flag_recent_listing + flag_low_history AS total_flags
FROM (${coin_analytics})
