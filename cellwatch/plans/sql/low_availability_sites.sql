-- Sites under 99 percent mean availability over the last 24 hours.
WITH w AS (SELECT * FROM ran_performance WHERE timestamp >= (SELECT max(timestamp) FROM ran_performance) - INTERVAL 24 HOUR),
s AS (SELECT site_id, avg((CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END)) AS avg_availability
      FROM w JOIN cell_site USING (cell_id) GROUP BY site_id)
SELECT * FROM s WHERE avg_availability < 99
