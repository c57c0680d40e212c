-- Every radio KPI per cell and day.
SELECT cell_id, CAST(timestamp AS DATE) AS day, count(*) AS samples,
       100.0::DOUBLE * sum(rrc_connestabsucc) / nullif(sum(rrc_connestabatt), 0) AS rrc_success_rate,
       100.0::DOUBLE * sum(handover_successes) / nullif(sum(handover_attempts), 0) AS ho_success_rate,
       avg((CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END)) AS avg_dl_prb,
       avg((CASE WHEN isnan(ul_prb_utilization) THEN NULL ELSE ul_prb_utilization END)) AS avg_ul_prb,
       avg((CASE WHEN isnan(dl_throughput_mbps) THEN NULL ELSE dl_throughput_mbps END)) AS avg_dl_throughput,
       avg((CASE WHEN isnan(ul_throughput_mbps) THEN NULL ELSE ul_throughput_mbps END)) AS avg_ul_throughput,
       avg((CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END)) AS avg_availability,
       avg((CASE WHEN isnan(erab_estabsuccrate) THEN NULL ELSE erab_estabsuccrate END)) AS avg_erab_rate,
       avg((CASE WHEN isnan(pdu_sessestabsuccrate) THEN NULL ELSE pdu_sessestabsuccrate END)) AS avg_pdu_rate
FROM ran_performance GROUP BY 1, 2
