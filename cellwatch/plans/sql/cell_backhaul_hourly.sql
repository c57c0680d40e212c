-- Hourly cell KPIs beside their backhaul link's hourly KPIs.
WITH c AS (SELECT cell_id, date_trunc('hour', timestamp) AS hour,
                  100.0::DOUBLE * sum(rrc_connestabsucc) / nullif(sum(rrc_connestabatt), 0) AS rrc_success_rate,
                  avg((CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END)) AS avg_availability
           FROM ran_performance GROUP BY 1, 2),
l AS (SELECT device_id, interface_id, date_trunc('hour', timestamp) AS hour, avg(packet_loss_percent) AS avg_loss_pct,
             avg(latency_ms) AS avg_latency_ms, max(bandwidth_utilization_in) AS max_util_in
      FROM transport_perf GROUP BY 1, 2, 3)
SELECT c.cell_id, c.hour, trim(s.transport_device_id) AS device_id, trim(s.transport_interface_id) AS interface_id,
       c.rrc_success_rate, c.avg_availability, l.avg_loss_pct, l.avg_latency_ms, l.max_util_in
FROM c LEFT JOIN cell_site s ON s.cell_id = c.cell_id
       LEFT JOIN l ON l.device_id = trim(s.transport_device_id) AND l.interface_id = trim(s.transport_interface_id)
                  AND l.hour = c.hour
