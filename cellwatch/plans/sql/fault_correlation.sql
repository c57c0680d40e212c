-- Correlation per link of hourly cell availability and hourly link loss.
WITH l AS (SELECT cell_id, trim(transport_device_id) AS device_id, trim(transport_interface_id) AS interface_id
           FROM cell_site WHERE transport_device_id IS NOT NULL),
x AS (SELECT l.device_id, l.interface_id, date_trunc('hour', r.timestamp) AS hour, avg((CASE WHEN isnan(r.cell_availability) THEN NULL ELSE r.cell_availability END)) AS x
      FROM ran_performance r JOIN l USING (cell_id) GROUP BY 1, 2, 3),
y AS (SELECT device_id, interface_id, date_trunc('hour', timestamp) AS hour, avg((CASE WHEN isnan(packet_loss_percent) THEN NULL ELSE packet_loss_percent END)) AS y
      FROM transport_perf GROUP BY 1, 2, 3),
p AS (SELECT * FROM x JOIN y USING (device_id, interface_id, hour) WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT device_id, interface_id, count(*) AS hours,
       CASE WHEN count(*) >= 3 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM p GROUP BY 1, 2
