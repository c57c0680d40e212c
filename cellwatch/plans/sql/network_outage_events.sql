-- Consecutive hours in which some cell behind a backhaul device is down, as one event per device.
WITH a AS (SELECT cell_id, date_trunc('hour', timestamp) AS hour, avg(CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END) AS availability
           FROM ran_performance GROUP BY 1, 2),
d AS (SELECT trim(s.transport_device_id) AS device_id, trim(s.transport_interface_id) AS interface_id, s.site_id, a.*
      FROM a JOIN cell_site s USING (cell_id) WHERE a.availability < 99 AND s.transport_device_id IS NOT NULL),
f AS (SELECT *, EXISTS (SELECT 1 FROM transport_perf t WHERE trim(t.device_id) = d.device_id AND trim(t.interface_id) = d.interface_id
                        AND date_trunc('hour', t.timestamp) = d.hour AND t.packet_loss_percent > 1 AND NOT isnan(t.packet_loss_percent)) AS lossy FROM d),
h AS (SELECT DISTINCT device_id, hour FROM f),
o AS (SELECT *, CASE WHEN lag(hour) OVER (PARTITION BY device_id ORDER BY hour) = hour - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS opens FROM h),
e AS (SELECT device_id, hour, sum(opens) OVER (PARTITION BY device_id ORDER BY hour) AS event FROM o)
SELECT device_id, min(hour) AS start_time, max(hour) + INTERVAL 1 HOUR AS end_time, count(DISTINCT cell_id) AS cells,
       count(DISTINCT site_id) AS sites, count(*) AS cell_hours, min(availability) AS min_availability,
       count(DISTINCT CASE WHEN lossy THEN hour END) AS lossy_hours,
       CASE WHEN bool_or(lossy) THEN 'backhaul' ELSE 'radio' END AS probable_cause
FROM f JOIN e USING (device_id, hour) GROUP BY device_id, event
