WITH RECURSIVE traits AS (
    SELECT coin_id, unnest([
        'symbol ' || nullif(symbol, ''),
        'image ' || nullif(image_url, ''),
        'name ' || nullif(lower(trim(name, ' ')), '')
    ]) AS trait
    FROM coins
), links AS (
    SELECT one.coin_id AS source, other.coin_id AS target
    FROM traits AS one JOIN traits AS other USING (trait)
), reach (coin_id, reached) AS (
    SELECT coin_id, coin_id FROM coins
    UNION
    SELECT coin_id, target FROM reach JOIN links ON source = reached
)
SELECT coin_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY coin_id
