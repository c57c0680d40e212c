-- All semantic-model KPIs by region and technology over the whole history.
SELECT s.region, upper(trim(r.technology)) AS technology, count(DISTINCT r.cell_id) AS cells,
       100.0::DOUBLE * sum(rrc_connestabsucc) / nullif(sum(rrc_connestabatt), 0) AS rrc_success_rate,
       100.0::DOUBLE * sum(handover_successes) / nullif(sum(handover_attempts), 0) AS ho_success_rate,
       avg((CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END)) AS avg_dl_prb,
       avg((CASE WHEN isnan(ul_prb_utilization) THEN NULL ELSE ul_prb_utilization END)) AS avg_ul_prb,
       avg((CASE WHEN isnan(dl_throughput_mbps) THEN NULL ELSE dl_throughput_mbps END)) AS avg_dl_throughput,
       avg((CASE WHEN isnan(ul_throughput_mbps) THEN NULL ELSE ul_throughput_mbps END)) AS avg_ul_throughput,
       avg((CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END)) AS avg_availability
FROM ran_performance r LEFT JOIN cell_site s USING (cell_id)
GROUP BY 1, 2
