SELECT
    (SELECT count(coin_id) FROM coins) AS coin_rows,
    snapshot_rows,
    (SELECT count(coin_id) FROM coin_classifications) AS label_rows,
    distinct_hours,
    first_snapshot,
    last_snapshot,
    (SELECT count(coin_id) FROM (${peg_candidates})) AS peg_candidates,
    (SELECT count(coin_id) FROM (${suspicious_volume})) AS suspicious_coins
FROM (${snapshot_coverage})
