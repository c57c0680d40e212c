-- Mean PRB per region over the last 24 hours.
WITH w AS (SELECT * FROM ran_performance WHERE timestamp >= (SELECT max(timestamp) FROM ran_performance) - INTERVAL 24 HOUR)
SELECT s.region, avg((CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END)) AS avg_dl_prb,
       avg((CASE WHEN isnan(ul_prb_utilization) THEN NULL ELSE ul_prb_utilization END)) AS avg_ul_prb
FROM w LEFT JOIN cell_site s USING (cell_id) GROUP BY s.region
