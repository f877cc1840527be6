-- The sixth character of tier_display is the tier's code: 1, S, 2, 3 or 4.
SELECT
    coin_id,
    snapshot_timestamp,
    lag(snapshot_timestamp) OVER history AS previous_snapshot,
    (lag(tier_display[6]) OVER history)::INTEGER AS from_tier,
    tier_display[6]::INTEGER AS to_tier,
    lag(market_cap_rank) OVER history AS from_rank,
    market_cap_rank AS to_rank
FROM (${rated_snapshots})
WHERE tier_display[6] IN ('2', '3', '4')
WINDOW history AS (PARTITION BY coin_id ORDER BY snapshot_timestamp)
QUALIFY from_tier <> to_tier
