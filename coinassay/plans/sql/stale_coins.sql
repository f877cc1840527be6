WITH listed AS (${latest_global})
SELECT
    coin_id,
    latest_snapshot,
    date_diff('hour', latest_snapshot, (SELECT max(snapshot_timestamp) FROM listed)) AS hours_stale,
    market_cap,
    market_cap_rank,
    ifnull(market_cap_rank IN (SELECT market_cap_rank FROM listed), false) AS rank_reused
FROM (${coin_analytics}) ANTI JOIN listed USING (coin_id)
