-- Ten sites with the highest mean downlink PRB over the last 24 hours.
WITH w AS (SELECT * FROM ran_performance WHERE timestamp >= (SELECT max(timestamp) FROM ran_performance) - INTERVAL 24 HOUR),
s AS (SELECT site_id, avg((CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END)) AS avg_dl_prb
      FROM w JOIN cell_site USING (cell_id) GROUP BY site_id),
r AS (SELECT *, row_number() OVER (ORDER BY avg_dl_prb DESC NULLS LAST, site_id) AS rnk FROM s)
SELECT rnk::INTEGER AS rank, site_id, avg_dl_prb,
       CASE WHEN avg_dl_prb > 85 THEN 'critical' WHEN avg_dl_prb > 70 THEN 'warning'
            WHEN avg_dl_prb IS NOT NULL THEN 'normal' END AS prb_severity
FROM r WHERE rnk <= 10
