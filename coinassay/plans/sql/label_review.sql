WITH ids AS (
    SELECT coin_id FROM price_snapshots
    UNION SELECT coin_id FROM coin_classifications
    UNION SELECT coin_id FROM regulated_coins
), compared AS (
    SELECT
        coin_id,
        coalesce(tier, 'UNCLASSIFIED') AS stored_tier,
        CASE
            WHEN coin_id IN (SELECT coin_id FROM regulated_coins) THEN 'TIER_1_CFTC'
            WHEN coin_id IN (SELECT coin_id FROM (${detect_stablecoins})) THEN 'TIER_S_STABLECOIN'
            ELSE 'UNCLASSIFIED'
        END AS fresh_tier,
        price_usd AS latest_price
    FROM ids
    LEFT JOIN coin_classifications USING (coin_id)
    LEFT JOIN (${latest_per_coin}) USING (coin_id)
)
SELECT * FROM compared WHERE stored_tier <> fresh_tier
