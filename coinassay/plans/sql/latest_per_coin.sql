SELECT * RENAME (snapshot_timestamp AS latest_snapshot)
FROM price_snapshots
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_timestamp DESC) = 1
