SELECT
    snapshot_timestamp,
    count(run_id) AS n_runs,
    ifnull(sum(rows_inserted) FILTER (status = 'success'), 0)::BIGINT AS logged_rows,
    count(coin_id) AS stored_rows,
    stored_rows - logged_rows AS difference
FROM (
    SELECT *, date_trunc('hour', run_at) AS snapshot_timestamp FROM run_log
    UNION ALL BY NAME
    SELECT * FROM price_snapshots
)
GROUP BY snapshot_timestamp
