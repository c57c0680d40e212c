-- Daily 5G cell KPIs from raw gNodeB counters.
SELECT cell_id, CAST(timestamp AS DATE) AS day, count(*) AS samples,
       100.0::DOUBLE * sum(rrc_connestabsucc) / nullif(sum(rrc_connestabatt), 0) AS rrc_success_rate,
       100.0::DOUBLE * sum(ngap_pdusessresourcesetupsucc) / nullif(sum(ngap_pdusessresourcesetupatt), 0) AS pdu_setup_success_rate,
       avg((CASE WHEN isnan(rru_prb_used_dl) THEN NULL ELSE rru_prb_used_dl END)) AS avg_dl_prb, avg((CASE WHEN isnan(drb_uethpdl) THEN NULL ELSE drb_uethpdl END)) AS avg_dl_throughput,
       avg((CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END)) AS avg_availability,
       sum(qos_flows_estab_succ)::BIGINT AS qos_flows, sum(xn_ho_execsuccnbr)::BIGINT AS ho_successes,
       sum(f1ap_pagingreceivednbr)::BIGINT AS paging
FROM gnodeb_perf GROUP BY 1, 2
