WITH clock AS (SELECT TIMESTAMP '2026-04-15' AS as_of)
SELECT * FROM (${analytics_at_clock})
