WITH sizes (table_name, row_count) AS (
    SELECT 'coins', count(*) FROM coins
    UNION ALL SELECT 'price_snapshots', count(*) FROM price_snapshots
    UNION ALL SELECT 'coin_classifications', count(*) FROM coin_classifications
    UNION ALL SELECT 'run_log', count(*) FROM run_log
)
SELECT table_name, ordinal_position::INTEGER AS "position", column_name, row_count
FROM information_schema.columns JOIN sizes USING (table_name)
