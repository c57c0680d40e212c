-- Fifteen-minute load per device, identical polls counted once.
WITH d AS (SELECT DISTINCT * FROM transport_perf)
SELECT device_id, time_bucket(INTERVAL 15 MINUTE, timestamp) AS window_start, count(*) AS polls,
       count(DISTINCT interface_id) AS interfaces, avg((CASE WHEN isnan(bandwidth_utilization_in) THEN NULL ELSE bandwidth_utilization_in END)) AS avg_util_in,
       max((CASE WHEN isnan(bandwidth_utilization_in) THEN NULL ELSE bandwidth_utilization_in END)) AS max_util_in, avg((CASE WHEN isnan(packet_loss_percent) THEN NULL ELSE packet_loss_percent END)) AS avg_loss_pct
FROM d GROUP BY 1, 2
