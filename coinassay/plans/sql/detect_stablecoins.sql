SELECT coin_id, n_snapshots, min_price, max_price, avg_price
FROM (${stream_stablecoin_watch})
WHERE is_stable
