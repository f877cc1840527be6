WITH seen AS (
    SELECT
        *,
        min(fetched_at) OVER (PARTITION BY coin_id) AS first_fetched_at
    FROM (${valid_records})
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fetched_at DESC, ingest_seq DESC) = 1
)
SELECT * FROM coins ANTI JOIN seen USING (coin_id)
UNION ALL
SELECT
    coin_id,
    seen.symbol,
    seen.name,
    seen.image_url,
    coalesce(coins.first_seen_at, first_fetched_at),
    greatest(coins.last_updated_at, fetched_at)
FROM seen LEFT JOIN coins USING (coin_id)
