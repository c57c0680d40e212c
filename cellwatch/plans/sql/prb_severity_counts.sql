-- Samples of the last 24 hours per PRB severity.
WITH w AS (SELECT * FROM ran_performance WHERE timestamp >= (SELECT max(timestamp) FROM ran_performance) - INTERVAL 24 HOUR)
SELECT CASE WHEN isnan(dl_prb_utilization) THEN NULL
            WHEN dl_prb_utilization > 85 THEN 'critical' WHEN dl_prb_utilization > 70 THEN 'warning'
            WHEN dl_prb_utilization IS NOT NULL THEN 'normal' END AS prb_severity,
       count(*) AS samples
FROM w GROUP BY 1
