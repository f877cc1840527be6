SELECT
    coin_id,
    snapshot_timestamp,
    tier_display,
    turnover_ratio,
    n_snapshots,
    flag_stablecoin_depeg,
    flag_extreme_turnover,
    flag_high_turnover,
    (first_seen_at + INTERVAL 7 DAY > snapshot_timestamp)::INTEGER AS flag_recent_listing,
    flag_low_history
FROM (${rated_snapshots}) JOIN coins USING (coin_id)
