-- Daily backhaul KPIs per interface.
SELECT device_id, interface_id, CAST(timestamp AS DATE) AS day, count(*) AS polls,
       avg(bandwidth_utilization_in) AS avg_util_in, max(bandwidth_utilization_in) AS max_util_in,
       avg(bandwidth_utilization_out) AS avg_util_out, avg(latency_ms) AS avg_latency_ms,
       max(latency_ms) AS max_latency_ms, avg(jitter_ms) AS avg_jitter_ms,
       avg(packet_loss_percent) AS avg_loss_pct, max(packet_loss_percent) AS max_loss_pct, avg(cpu_load) AS avg_cpu,
       sum(greatest(interface_discards_in, 0))::BIGINT AS discards_in,
       sum(greatest(interface_errors_out, 0))::BIGINT AS errors_out
FROM transport_perf GROUP BY 1, 2, 3
