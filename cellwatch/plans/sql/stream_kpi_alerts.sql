-- One alert per sample and missed target.
WITH r AS (SELECT r.*, s.region, s.city,
                  100.0::DOUBLE * rrc_connestabsucc / nullif(rrc_connestabatt, 0) AS rrc,
                  (CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END) AS prb, (CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END) AS av, (CASE WHEN isnan(dl_throughput_mbps) THEN NULL ELSE dl_throughput_mbps END) AS thr
           FROM ran_performance r LEFT JOIN cell_site s USING (cell_id)),
a AS (SELECT *, CASE WHEN prb > 85 THEN 'critical' WHEN prb > 70 THEN 'warning' WHEN prb IS NOT NULL THEN 'normal' END AS sev FROM r)
SELECT timestamp, cell_id, 'rrc' AS target, rrc AS value, sev AS prb_severity, region, city FROM a WHERE rrc < 95
UNION ALL SELECT timestamp, cell_id, 'prb', prb, sev, region, city FROM a WHERE prb >= 70
UNION ALL SELECT timestamp, cell_id, 'availability', av, sev, region, city FROM a WHERE av < 99
UNION ALL SELECT timestamp, cell_id, 'throughput', thr, sev, region, city FROM a WHERE thr < 10
