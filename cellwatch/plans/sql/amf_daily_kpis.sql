-- Daily AMF KPIs.
SELECT amf_id, CAST(timestamp AS DATE) AS day, 100.0::DOUBLE * sum(rm_regsucc) / nullif(sum(rm_regatt), 0) AS registration_success_rate,
       100.0::DOUBLE * sum(mm_mobilityregupdatesucc) / nullif(sum(mm_mobilityregupdateatt), 0) AS mobility_update_success_rate,
       avg(rm_registeredues) AS avg_registered_ues, max(rm_registeredues) AS max_registered_ues,
       avg(cpu_load) AS avg_cpu, max(cpu_load) AS max_cpu, sum(paging_attempts)::BIGINT AS paging_attempts
FROM amf_perf GROUP BY 1, 2
