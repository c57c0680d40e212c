-- Quality-of-experience score per site over the last 24 hours.
WITH w AS (SELECT * FROM ran_performance WHERE timestamp >= (SELECT max(timestamp) FROM ran_performance) - INTERVAL 24 HOUR),
p AS (SELECT site_id,
             100.0::DOUBLE * sum(rrc_connestabsucc) / nullif(sum(rrc_connestabatt), 0) AS rrc_success_rate,
             avg((CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END)) AS avg_availability,
             100.0::DOUBLE * sum(handover_successes) / nullif(sum(handover_attempts), 0) AS ho_success_rate,
             100.0::DOUBLE * avg((CASE WHEN isnan(dl_throughput_mbps) THEN NULL ELSE dl_throughput_mbps END)) / 10 AS share,
             CASE WHEN share > 100 THEN 100 ELSE share END AS throughput_score
      FROM w JOIN cell_site USING (cell_id) GROUP BY site_id)
SELECT * EXCLUDE (share), (coalesce(rrc_success_rate, 0) + coalesce(avg_availability, 0) + coalesce(ho_success_rate, 0)
           + coalesce(throughput_score, 0))
          / nullif((rrc_success_rate IS NOT NULL)::INT + (avg_availability IS NOT NULL)::INT
                   + (ho_success_rate IS NOT NULL)::INT + (throughput_score IS NOT NULL)::INT, 0) AS qoe_score
FROM p
