WITH searches AS (
    SELECT unnest(['b.c', '^wrapped|dollar', 'ÉCLA', '']) AS "pattern", *
    FROM (${coin_analytics})
)
SELECT "pattern", coin_id, symbol, name, market_cap_rank, tier_display
FROM searches
WHERE regexp_matches(name, "pattern", 'i') OR regexp_matches(symbol, "pattern", 'i')
