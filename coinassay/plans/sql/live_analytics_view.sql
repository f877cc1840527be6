-- Each name stands in for the stored table, as it is at that stage, in the statements below it.
WITH responses AS (${run_records}),
ingested_coins AS (WITH feed_records AS (FROM responses) SELECT * FROM (${coins_upsert})),
ingested_snapshots AS (WITH feed_records AS (FROM responses) SELECT * FROM (${ingest_backfill})),
clock AS (SELECT TIMESTAMP '2026-04-25' AS as_of),
stages AS (
    SELECT 1 AS stage, * FROM (${coin_analytics})
    UNION ALL
    SELECT * FROM (
        WITH coins AS (FROM ingested_coins),
        price_snapshots AS (FROM ingested_snapshots),
        filled_coins AS (${coins_upsert}),
        filled_snapshots AS (${ingest_backfill})
        SELECT 2, * FROM (${coin_analytics})
        UNION ALL
        SELECT 3, * FROM (${analytics_at_clock})
        UNION ALL
        SELECT 4, * FROM (
            WITH coins AS (FROM filled_coins), price_snapshots AS (FROM filled_snapshots)
            SELECT * FROM (${analytics_at_clock})
        )
        UNION ALL
        SELECT 5, * FROM (${feed_to_analytics})
    )
)
SELECT
    stage,
    coin_id,
    symbol,
    name,
    first_seen_at,
    latest_snapshot,
    price_usd,
    market_cap,
    volume_24h,
    n_snapshots,
    tier_display,
    COLUMNS('^flag_')
FROM stages
