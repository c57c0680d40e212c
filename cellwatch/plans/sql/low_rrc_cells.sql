-- Cells under 95 percent connection success over the last 24 hours.
WITH w AS (SELECT * FROM ran_performance WHERE timestamp >= (SELECT max(timestamp) FROM ran_performance) - INTERVAL 24 HOUR),
c AS (SELECT cell_id, 100.0::DOUBLE * sum(rrc_connestabsucc) / nullif(sum(rrc_connestabatt), 0) AS rrc_success_rate
      FROM w GROUP BY cell_id)
SELECT c.cell_id, s.site_id, s.city, s.region, c.rrc_success_rate
FROM c LEFT JOIN cell_site s ON s.cell_id = c.cell_id
WHERE c.rrc_success_rate < 95
