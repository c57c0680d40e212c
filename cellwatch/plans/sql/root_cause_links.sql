-- Links ranked by incidents overlapping their degraded samples.
WITH h AS (SELECT cell_id, timestamp, avg((CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END)) AS a FROM ran_performance GROUP BY 1, 2),
q AS (SELECT *, max(timestamp) OVER (PARTITION BY cell_id) AS last_ts FROM h WHERE a IS NOT NULL),
b AS (SELECT *, epoch_us(timestamp) - 3600000000 * row_number() OVER (PARTITION BY cell_id ORDER BY timestamp) AS g
      FROM q WHERE a < 99),
i AS (SELECT cell_id, min(timestamp) AS start_time, max(timestamp) + INTERVAL 1 HOUR AS end_time, count(*) AS hours,
             min(a) AS min_availability, max(timestamp) = max(last_ts) AS is_open
      FROM b GROUP BY cell_id, g),
l AS (SELECT cell_id, trim(transport_device_id) AS device_id, trim(transport_interface_id) AS interface_id
      FROM cell_site WHERE transport_device_id IS NOT NULL),
c AS (SELECT l.device_id, l.interface_id, count(DISTINCT (i.cell_id, i.start_time)) AS incidents
      FROM i JOIN l USING (cell_id)
      WHERE EXISTS (SELECT 1 FROM transport_perf t WHERE t.device_id = l.device_id AND t.interface_id = l.interface_id
                    AND (CASE WHEN isnan(t.packet_loss_percent) THEN NULL ELSE t.packet_loss_percent END) > 1 AND t.timestamp >= i.start_time AND t.timestamp < i.end_time)
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY incidents DESC, device_id, interface_id) AS rnk FROM c)
SELECT rnk::INTEGER AS rank, device_id, interface_id, incidents FROM r WHERE rnk <= 10
