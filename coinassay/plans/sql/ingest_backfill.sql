SELECT * FROM price_snapshots
UNION ALL
SELECT * FROM (${snapshots_insert_new})
