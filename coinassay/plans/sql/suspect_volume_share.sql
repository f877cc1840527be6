WITH closes AS (
    SELECT
        *,
        snapshot_timestamp::DATE AS "day",
        market_cap > 0 AND volume_24h > market_cap AS suspect
    FROM (${rated_snapshots})
    QUALIFY row_number() OVER (PARTITION BY coin_id, "day" ORDER BY snapshot_timestamp DESC) = 1
)
SELECT
    "day",
    tier_display,
    count(*) AS n_coins,
    count(*) FILTER (suspect) AS n_suspect,
    ifnull(sum(volume_24h), 0) AS total_volume,
    ifnull(sum(volume_24h) FILTER (suspect), 0) AS suspect_volume,
    if(total_volume > 0, suspect_volume / total_volume, NULL) AS suspect_share
FROM closes
GROUP BY "day", tier_display
