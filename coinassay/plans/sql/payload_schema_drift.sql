WITH listings AS (
    SELECT DISTINCT
        payload_id,
        fetched_at::DATE AS "day",
        CASE WHEN json_valid(body) THEN json_extract(body, '$$[*]') END AS items
    FROM feed_payloads
    WHERE http_status < 400
), objects AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, *
    FROM (SELECT "day", unnest(items) AS item FROM listings)
    WHERE json_type(item) = 'OBJECT'
), members AS (
    SELECT "day", member.key AS field, arg_max(member.type, member.id) AS kind
    FROM objects, json_each(item) AS member
    GROUP BY serial, "day", member.key
), days AS (
    SELECT "day", count(*) AS n_objects FROM objects GROUP BY "day"
), known AS (
    SELECT unnest([
        'id', 'symbol', 'name', 'image', 'current_price', 'market_cap', 'total_volume',
        'price_change_percentage_24h', 'circulating_supply', 'market_cap_rank'
    ]) AS field
)
SELECT
    "day",
    field,
    field IN (FROM known) AS expected,
    n_objects,
    n_objects - count(kind) AS n_missing,
    count(*) FILTER (kind = 'NULL') AS n_null,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
    count(*) FILTER (kind = 'VARCHAR') AS n_string,
    count(*) FILTER (kind = 'BOOLEAN') AS n_boolean,
    count(*) FILTER (kind IN ('ARRAY', 'OBJECT')) AS n_nested
FROM (FROM members UNION ALL SELECT "day", field, NULL FROM days, known) JOIN days USING ("day")
GROUP BY "day", field, n_objects
