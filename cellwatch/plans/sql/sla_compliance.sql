-- Share of samples meeting each target, per region.
WITH f AS (SELECT s.region,
                  100.0::DOUBLE * rrc_connestabsucc / nullif(rrc_connestabatt, 0) >= 95 AS a,
                  (CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END) < 70 AS b,
                  (CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END) >= 99 AS c,
                  (CASE WHEN isnan(dl_throughput_mbps) THEN NULL ELSE dl_throughput_mbps END) >= 10 AS d
           FROM ran_performance r LEFT JOIN cell_site s USING (cell_id)),
g AS (SELECT *, CASE WHEN a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL
                     THEN a AND b AND c AND d END AS e FROM f)
SELECT region, count(*) AS samples,
       100.0::DOUBLE * count(*) FILTER (WHERE a) / nullif(count(a), 0) AS rrc_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE b) / nullif(count(b), 0) AS prb_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE c) / nullif(count(c), 0) AS availability_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE d) / nullif(count(d), 0) AS throughput_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE e) / nullif(count(e), 0) AS all_targets_pct
FROM g GROUP BY region
