-- Hourly KPIs of the city 'Marvela' over the network's last 24 hours.
WITH w AS (SELECT * FROM ran_performance WHERE timestamp >= (SELECT max(timestamp) FROM ran_performance) - INTERVAL 24 HOUR)
SELECT timestamp AS hour,
       100.0::DOUBLE * sum(rrc_connestabsucc) / nullif(sum(rrc_connestabatt), 0) AS rrc_success_rate,
       avg((CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END)) AS avg_dl_prb,
       avg((CASE WHEN isnan(ul_prb_utilization) THEN NULL ELSE ul_prb_utilization END)) AS avg_ul_prb,
       avg((CASE WHEN isnan(dl_throughput_mbps) THEN NULL ELSE dl_throughput_mbps END)) AS avg_dl_throughput,
       avg((CASE WHEN isnan(ul_throughput_mbps) THEN NULL ELSE ul_throughput_mbps END)) AS avg_ul_throughput,
       avg((CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END)) AS avg_availability,
       100.0::DOUBLE * sum(handover_successes) / nullif(sum(handover_attempts), 0) AS ho_success_rate
FROM w WHERE cell_id IN (SELECT cell_id FROM cell_site WHERE upper(trim(city)) = 'MARVELA')
GROUP BY timestamp
