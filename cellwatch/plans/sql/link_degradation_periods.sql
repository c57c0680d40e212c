-- Runs of consecutive degraded 15-minute polls per interface.
WITH p AS (SELECT device_id, interface_id, timestamp, avg((CASE WHEN isnan(packet_loss_percent) THEN NULL ELSE packet_loss_percent END)) AS loss
           FROM transport_perf GROUP BY 1, 2, 3),
q AS (SELECT *, max(timestamp) OVER (PARTITION BY device_id, interface_id) AS last_ts FROM p WHERE loss IS NOT NULL),
b AS (SELECT *, epoch_us(timestamp) - 900000000 * row_number() OVER (PARTITION BY device_id, interface_id ORDER BY timestamp) AS g
      FROM q WHERE loss > 1)
SELECT device_id, interface_id, min(timestamp) AS start_time, max(timestamp) + INTERVAL 15 MINUTE AS end_time,
       count(*) AS polls, max(loss) AS peak_loss_pct, max(timestamp) = max(last_ts) AS is_open
FROM b GROUP BY device_id, interface_id, g
