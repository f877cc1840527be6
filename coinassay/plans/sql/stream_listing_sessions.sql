WITH paused AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY coin_id ORDER BY fetched_at) AS pause
    FROM (${valid_records})
), spells AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 25 HOUR)
        OVER (PARTITION BY coin_id ORDER BY fetched_at) AS spell
    FROM paused
)
SELECT
    coin_id,
    min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at,
    count(*) AS n_records
FROM spells
GROUP BY coin_id, spell
