-- The sixth character of tier_display is the tier's code: 1, S, 2, 3 or 4.
SELECT
    tier_display,
    (row_number() OVER (ORDER BY count(*) DESC, tier_display))::INTEGER AS "position",
    count(*) AS n_coins,
    color,
    badge
FROM (${coin_analytics})
JOIN (
    VALUES ('1', '#10b981', '🟢'), ('S', '#3b82f6', '🔵'), ('2', '#84cc16', '🟢'),
        ('3', '#eab308', '🟡'), ('4', '#ef4444', '🔴')
) AS styles (code, color, badge) ON code = tier_display[6]
GROUP BY tier_display, color, badge
