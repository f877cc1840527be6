WITH candidates AS (
    SELECT
        coin_id,
        'TIER_1_CFTC' AS tier,
        'SEC/CFTC Release 33-11412' AS classification_source,
        TIMESTAMP '2026-04-15' AS classified_at,
        'Classified as digital commodity, March 17 2026' AS notes,
        1 AS precedence
    FROM regulated_coins
    UNION ALL
    SELECT *, CASE WHEN tier = 'TIER_1_CFTC' THEN 2 ELSE 4 END FROM coin_classifications
    UNION ALL
    SELECT
        coin_id,
        'TIER_S_STABLECOIN',
        'Auto-detected: price stability over 24h',
        TIMESTAMP '2026-04-15',
        printf(
            'Avg $$%.4f, range [%.4f, %.4f], %d snapshots',
            avg_price::DECIMAL(18, 12)::DECIMAL(18, 4),
            min_price::DECIMAL(18, 12)::DECIMAL(18, 4),
            max_price::DECIMAL(18, 12)::DECIMAL(18, 4),
            n_snapshots
        ),
        3
    FROM (${detect_stablecoins})
)
SELECT * EXCLUDE (precedence)
FROM candidates
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY precedence) = 1
