WITH marked AS (
    SELECT *, [symbol, name, image_url] IS DISTINCT FROM lag([symbol, name, image_url])
        OVER (PARTITION BY coin_id ORDER BY fetched_at, ingest_seq) AS changed
    FROM (SELECT DISTINCT * FROM (${valid_records}))
), numbered AS (
    SELECT *, count(*) FILTER (changed)
        OVER (PARTITION BY coin_id ORDER BY fetched_at, ingest_seq) AS version
    FROM marked
)
SELECT
    coin_id,
    version,
    symbol,
    name,
    image_url,
    min(fetched_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY coin_id ORDER BY version) AS valid_to,
    count(*) AS n_records
FROM numbered
GROUP BY coin_id, version, symbol, name, image_url
