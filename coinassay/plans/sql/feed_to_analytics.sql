-- Each name stands in for the stored table, as it is after the load, in the statements below it.
WITH loaded_coins AS (${coins_upsert}), loaded_snapshots AS (${ingest_backfill})
SELECT * FROM (
    WITH coins AS (FROM loaded_coins),
    price_snapshots AS (FROM loaded_snapshots),
    refreshed_labels AS (${classify_coins}),
    clock AS (SELECT TIMESTAMP '2026-04-25' AS as_of)
    SELECT * FROM (
        WITH coin_classifications AS (FROM refreshed_labels)
        SELECT * FROM (${analytics_at_clock})
    )
)
