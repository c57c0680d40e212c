-- Each cell's busiest hour of day by mean attempts.
WITH h AS (SELECT cell_id, hour(timestamp) AS h, avg(rrc_connestabatt) AS att,
                  avg((CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END)) AS prb
           FROM ran_performance GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY att DESC, h) AS rnk FROM h WHERE att IS NOT NULL)
SELECT cell_id, h::INTEGER AS busy_hour, att AS busy_hour_avg_attempts, prb AS busy_hour_avg_dl_prb
FROM k WHERE rnk = 1
