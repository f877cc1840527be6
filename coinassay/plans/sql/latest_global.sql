SELECT * FROM price_snapshots QUALIFY rank() OVER (ORDER BY snapshot_timestamp DESC) = 1
