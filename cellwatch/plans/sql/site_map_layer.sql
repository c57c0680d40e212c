-- Per-site position and last-24-hour KPIs.
WITH w AS (SELECT * FROM ran_performance WHERE timestamp >= (SELECT max(timestamp) FROM ran_performance) - INTERVAL 24 HOUR),
i AS (SELECT site_id, count(*) AS cells, avg(location_lat) AS latitude, avg(location_lon) AS longitude
      FROM cell_site WHERE site_id IS NOT NULL GROUP BY 1),
k AS (SELECT site_id,
             100.0::DOUBLE * sum(rrc_connestabsucc) / nullif(sum(rrc_connestabatt), 0) AS rrc_success_rate,
             avg((CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END)) AS avg_dl_prb,
             avg((CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END)) AS avg_availability
      FROM w JOIN cell_site USING (cell_id) GROUP BY 1)
SELECT i.site_id, cells, latitude, longitude, rrc_success_rate, avg_dl_prb, avg_availability,
       CASE WHEN avg_dl_prb > 85 THEN 'critical' WHEN avg_dl_prb > 70 THEN 'warning'
            WHEN avg_dl_prb IS NOT NULL THEN 'normal' END AS prb_severity
FROM i LEFT JOIN k USING (site_id)
