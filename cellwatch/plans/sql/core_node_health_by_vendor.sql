-- Core node load and success by vendor and software version.
SELECT c.node_type, upper(trim(e.vendor)) AS vendor, e.software_version, count(DISTINCT c.node_id) AS nodes,
       avg(cpu_load) AS avg_cpu, max(cpu_load) AS max_cpu, avg(memory_utilization) AS avg_memory,
       100.0::DOUBLE * sum(registration_successes) / nullif(sum(registration_attempts), 0) AS registration_success_rate,
       100.0::DOUBLE * sum(session_establish_successes) / nullif(sum(session_establish_attempts), 0) AS session_success_rate
FROM core_performance c LEFT JOIN network_element e ON e.element_id = c.node_id
GROUP BY 1, 2, 3
