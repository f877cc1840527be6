SELECT 'snapshots_without_coin' AS problem, coin_id, count(*) AS n_rows
FROM price_snapshots ANTI JOIN coins USING (coin_id)
GROUP BY coin_id
UNION ALL
SELECT 'coin_without_snapshots', coin_id, 1 FROM coins ANTI JOIN price_snapshots USING (coin_id)
UNION ALL
SELECT 'label_without_coin', coin_id, 1 FROM coin_classifications ANTI JOIN coins USING (coin_id)
UNION ALL
SELECT 'regulated_without_coin', coin_id, 1 FROM regulated_coins ANTI JOIN coins USING (coin_id)
