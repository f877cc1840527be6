-- Every snapshot with its coin's label and all that follows from its own values and place.
SELECT
    *,
    coalesce(tier = 'TIER_S_STABLECOIN', false) AS is_stablecoin,
    CASE
        WHEN tier = 'TIER_1_CFTC' THEN 'Tier 1: CFTC-Classified'
        WHEN is_stablecoin THEN 'Tier S: Stablecoin'
        WHEN coalesce(market_cap_rank > 200, true) THEN 'Tier 4: Small-cap'
        WHEN market_cap_rank > 50 THEN 'Tier 3: Mid-cap'
        ELSE 'Tier 2: Large-cap Unclassified'
    END AS tier_display,
    if(market_cap > 0, volume_24h / market_cap, NULL) AS turnover_ratio,
    if(turnover_ratio IS NULL, 0, len([m FOR m IN [2, 5] IF volume_24h > m * market_cap]))
        AS turnover_level,
    row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_timestamp) AS n_snapshots,
    (is_stablecoin AND abs(price_usd - 1) > 0.03)::INTEGER AS flag_stablecoin_depeg,
    (tier IS NOT NULL AND NOT is_stablecoin AND turnover_level = 2)::INTEGER
        AS flag_extreme_turnover,
    (tier IS NOT NULL AND NOT is_stablecoin AND turnover_level = 1)::INTEGER AS flag_high_turnover,
    (n_snapshots < 24)::INTEGER AS flag_low_history
FROM price_snapshots LEFT JOIN coin_classifications USING (coin_id)
