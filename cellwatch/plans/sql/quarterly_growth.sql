-- Attempts per region and quarter with QoQ and YoY growth.
WITH q AS (SELECT s.region, date_trunc('quarter', r.timestamp)::DATE AS quarter_start, sum(rrc_connestabatt)::BIGINT AS attempts
           FROM ran_performance r LEFT JOIN cell_site s USING (cell_id) GROUP BY 1, 2)
SELECT a.region, a.quarter_start, a.attempts,
       100.0::DOUBLE * (a.attempts - p.attempts) / nullif(p.attempts, 0) AS qoq_growth_pct,
       100.0::DOUBLE * (a.attempts - y.attempts) / nullif(y.attempts, 0) AS yoy_growth_pct
FROM q a LEFT JOIN q p ON p.region IS NOT DISTINCT FROM a.region AND p.quarter_start = a.quarter_start - INTERVAL 3 MONTH
         LEFT JOIN q y ON y.region IS NOT DISTINCT FROM a.region AND y.quarter_start = a.quarter_start - INTERVAL 12 MONTH
