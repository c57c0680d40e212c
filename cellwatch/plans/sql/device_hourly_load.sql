-- Hourly load per transport device.
SELECT device_id, date_trunc('hour', timestamp) AS hour, count(DISTINCT interface_id) AS interfaces, count(*) AS polls,
       avg((CASE WHEN isnan(bandwidth_utilization_in) THEN NULL ELSE bandwidth_utilization_in END)) AS avg_util_in, max((CASE WHEN isnan(bandwidth_utilization_in) THEN NULL ELSE bandwidth_utilization_in END)) AS max_util_in,
       avg((CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END)) AS avg_latency_ms, sum(greatest(interface_discards_in, 0))::BIGINT AS discards_in
FROM transport_perf GROUP BY 1, 2
