WITH listings AS (
    SELECT DISTINCT
        payload_id,
        fetched_at,
        CASE WHEN json_valid(body) THEN json_extract(body, '$$[*]') END AS items
    FROM feed_payloads
    WHERE http_status < 400
), elements AS (
    SELECT payload_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM listings
)
-- Numbers are cast from their JSON text, in which a quoted number still has its quotes.
SELECT
    payload_id,
    place::INTEGER AS "position",
    fetched_at,
    item ->> 'id' AS id,
    item ->> 'symbol' AS symbol,
    item ->> 'name' AS name,
    item ->> 'image' AS image,
    TRY_CAST((item -> 'current_price')::VARCHAR AS DOUBLE) AS current_price,
    TRY_CAST((item -> 'market_cap')::VARCHAR AS DOUBLE) AS market_cap,
    TRY_CAST((item -> 'total_volume')::VARCHAR AS DOUBLE) AS total_volume,
    TRY_CAST((item -> 'price_change_percentage_24h')::VARCHAR AS DOUBLE)
        AS price_change_percentage_24h,
    TRY_CAST((item -> 'circulating_supply')::VARCHAR AS DOUBLE) AS circulating_supply,
    CASE
        WHEN json_type(item, 'market_cap_rank') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(item ->> 'market_cap_rank' AS INTEGER)
    END AS market_cap_rank
FROM elements
