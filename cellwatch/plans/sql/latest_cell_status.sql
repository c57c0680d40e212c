-- Newest sample per cell with severity and the all-targets flag.
WITH t AS (SELECT cell_id, max(timestamp) AS last_timestamp FROM ran_performance GROUP BY 1),
v AS (SELECT r.cell_id, t.last_timestamp,
             100.0::DOUBLE * sum(rrc_connestabsucc) / nullif(sum(rrc_connestabatt), 0) AS rrc_success_rate,
             avg((CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END)) AS dl_prb,
             avg((CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END)) AS availability,
             avg((CASE WHEN isnan(dl_throughput_mbps) THEN NULL ELSE dl_throughput_mbps END)) AS dl_throughput
      FROM ran_performance r JOIN t ON r.cell_id = t.cell_id AND r.timestamp = t.last_timestamp
      GROUP BY 1, 2)
SELECT *, CASE WHEN dl_prb > 85 THEN 'critical' WHEN dl_prb > 70 THEN 'warning'
               WHEN dl_prb IS NOT NULL THEN 'normal' END AS prb_severity,
       (rrc_success_rate >= 95 AND dl_prb < 70 AND availability >= 99 AND dl_throughput >= 10) AS meets_all_targets
FROM v
