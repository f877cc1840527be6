SELECT
    count(*) AS coin_count,
    ifnull(sum(market_cap), 0) AS total_market_cap,
    ifnull(sum(volume_24h), 0) AS total_volume_24h,
    max(latest_snapshot) AS data_freshness,
    ifnull(100 * sum(market_cap) FILTER (symbol = 'BTC') / nullif(total_market_cap, 0), 0)
        AS btc_dominance,
    ifnull(sum(
        flag_stablecoin_depeg + flag_extreme_turnover + flag_high_turnover
        + flag_recent_listing + flag_low_history
    ), 0)::BIGINT AS total_flags
FROM (${coin_analytics})
