-- Polls with loss above one percent.
SELECT device_id, interface_id, timestamp, packet_loss_percent, latency_ms FROM transport_perf
WHERE (CASE WHEN isnan(packet_loss_percent) THEN NULL ELSE packet_loss_percent END) > 1
