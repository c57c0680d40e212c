-- Daily KPIs per core node type.
SELECT node_type, CAST(timestamp AS DATE) AS day,
       100.0::DOUBLE * sum(registration_successes) / nullif(sum(registration_attempts), 0) AS registration_success_rate,
       100.0::DOUBLE * sum(session_establish_successes) / nullif(sum(session_establish_attempts), 0) AS session_success_rate,
       avg(active_sessions) AS avg_active_sessions, avg(cpu_load) AS avg_cpu, max(cpu_load) AS max_cpu,
       avg(memory_utilization) AS avg_memory, sum(paging_attempts)::BIGINT AS paging_attempts,
       sum(dl_data_volume_gb) AS dl_volume_gb, sum(ul_data_volume_gb) AS ul_volume_gb
FROM core_performance GROUP BY 1, 2
