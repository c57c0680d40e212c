-- Hourly radio KPIs per technology, identical rows counted once.
WITH d AS (SELECT DISTINCT * FROM ran_performance)
SELECT date_trunc('hour', timestamp) AS window_start, upper(trim(technology)) AS technology, count(*) AS samples,
       100.0::DOUBLE * sum(rrc_connestabsucc) / nullif(sum(rrc_connestabatt), 0) AS rrc_success_rate,
       100.0::DOUBLE * sum(handover_successes) / nullif(sum(handover_attempts), 0) AS ho_success_rate,
       avg((CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END)) AS avg_dl_prb, avg((CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END)) AS avg_availability,
       avg((CASE WHEN isnan(dl_throughput_mbps) THEN NULL ELSE dl_throughput_mbps END)) AS avg_dl_throughput
FROM d GROUP BY 1, 2
