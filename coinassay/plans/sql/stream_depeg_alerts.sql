SELECT
    coin_id,
    snapshot_timestamp AS alert_hour,
    count(DISTINCT ingest_seq) AS n_quotes,
    min(fetched_at) AS first_fetched_at,
    max(abs(price_usd - 1)) * 100 AS max_off_peg_pct
FROM (${valid_records}) JOIN coin_classifications USING (coin_id)
WHERE tier = 'TIER_S_STABLECOIN' AND abs(price_usd - 1) > 0.03
GROUP BY ALL
