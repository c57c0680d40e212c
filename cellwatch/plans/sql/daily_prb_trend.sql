-- Daily mean PRB per region with seven-day moving mean and daily change.
WITH d AS (SELECT s.region, CAST(r.timestamp AS DATE) AS day, avg((CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END)) AS avg_dl_prb
           FROM ran_performance r LEFT JOIN cell_site s USING (cell_id) GROUP BY 1, 2)
SELECT a.region, a.day, a.avg_dl_prb,
       (SELECT avg(b.avg_dl_prb) FROM d b WHERE b.region IS NOT DISTINCT FROM a.region
              AND b.day BETWEEN a.day - 6 AND a.day) AS moving_avg_7d,
       a.avg_dl_prb - (SELECT b.avg_dl_prb FROM d b WHERE b.region IS NOT DISTINCT FROM a.region AND b.day = a.day - 1) AS change_1d
FROM d a
