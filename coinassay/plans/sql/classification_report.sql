WITH refreshed_labels AS (${classify_coins})
SELECT 'labels' AS section, 'regulated' AS item, count(*) AS n FROM regulated_coins
UNION ALL
SELECT 'labels', 'detected', count(*) FROM (${detect_stablecoins})
UNION ALL
SELECT 'labels', 'total', count(*) FROM refreshed_labels
UNION ALL
SELECT * FROM (
    WITH coin_classifications AS (FROM refreshed_labels)
    SELECT 'tier', tier_display, n_coins FROM (${tier_counts})
    UNION ALL
    SELECT 'flag', flag, n_coins FROM (${flag_counts})
)
