WITH present AS (
    SELECT DISTINCT
        coin_id,
        snapshot_timestamp::DATE AS "day",
        min(snapshot_timestamp::DATE) OVER (PARTITION BY coin_id) AS first_day
    FROM price_snapshots
)
SELECT
    today."day",
    count(*) AS n_present,
    count(*) FILTER (today."day" = today.first_day) AS n_new,
    count(*) FILTER (today."day" > today.first_day AND yesterday.coin_id IS NULL) AS n_returned,
    (SELECT count(*) FROM present WHERE present."day" = today."day" - 1) - count(yesterday.coin_id)
        AS n_left
FROM present AS today
LEFT JOIN present AS yesterday
    ON yesterday.coin_id = today.coin_id AND yesterday."day" = today."day" - 1
GROUP BY today."day"
