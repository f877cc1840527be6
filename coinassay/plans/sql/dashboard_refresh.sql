SELECT
    *,
    printf('$$%.2fT', total_market_cap / 1e12) AS market_cap_text,
    printf('$$%.1fB', total_volume_24h / 1e9) AS volume_text,
    printf('%.1f%%', btc_dominance) AS dominance_text,
    ifnull(strftime(data_freshness, '%Y-%m-%d %H:%M:%S'), '') AS freshness_text
FROM (${market_stats})
