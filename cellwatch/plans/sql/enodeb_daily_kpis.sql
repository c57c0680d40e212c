-- Daily 4G cell KPIs from raw eNodeB counters.
SELECT cell_id, CAST(timestamp AS DATE) AS day, count(*) AS samples,
       100.0::DOUBLE * sum(rrc_connestabsucc) / nullif(sum(rrc_connestabatt), 0) AS rrc_success_rate,
       100.0::DOUBLE * sum(s1sig_connestabsucc) / nullif(sum(s1sig_connestabatt), 0) AS s1_success_rate,
       100.0::DOUBLE * sum(erab_estabinitsucc_nbr_qci) / nullif(sum(erab_estabinitattnbr_qci), 0) AS erab_success_rate,
       avg((CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END)) AS avg_dl_prb, avg((CASE WHEN isnan(dl_throughput_cell) THEN NULL ELSE dl_throughput_cell END)) AS avg_dl_throughput,
       avg((CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END)) AS avg_availability,
       sum(x2_ho_execsuccnbr)::BIGINT AS ho_successes, sum(f1ap_pagingreceivednbr)::BIGINT AS paging
FROM enodeb_perf GROUP BY 1, 2
