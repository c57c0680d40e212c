-- Radio samples under 99 percent availability with the lossy polls of the cell's link in the hour from then on.
SELECT DISTINCT r.cell_id, r.timestamp AS sample_time, r.cell_availability, trim(s.transport_device_id) AS device_id,
       trim(s.transport_interface_id) AS interface_id, t.timestamp AS poll_time, t.packet_loss_percent
FROM ran_performance r JOIN cell_site s USING (cell_id)
JOIN transport_perf t ON trim(t.device_id) = trim(s.transport_device_id) AND trim(t.interface_id) = trim(s.transport_interface_id)
     AND t.timestamp >= r.timestamp AND t.timestamp < r.timestamp + INTERVAL 1 HOUR
WHERE r.cell_availability < 99 AND NOT isnan(r.cell_availability) AND t.packet_loss_percent > 1 AND NOT isnan(t.packet_loss_percent)
