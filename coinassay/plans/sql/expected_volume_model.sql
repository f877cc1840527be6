WITH points AS (
    SELECT coin_id, ln(market_cap) AS x, ln(volume_24h) AS y
    FROM price_snapshots
    WHERE market_cap > 0 AND volume_24h > 0
), fitted AS (
    SELECT
        *,
        min(x) OVER () < max(x) OVER () AS caps_differ,
        if(caps_differ, regr_intercept(y, x) OVER (), NULL) AS intercept,
        if(caps_differ, regr_slope(y, x) OVER (), NULL) AS slope
    FROM points
)
SELECT
    coin_id,
    count(*) AS n_snapshots,
    intercept,
    slope,
    exp(avg(y - intercept - slope * x)) AS excess_factor
FROM fitted
GROUP BY ALL
