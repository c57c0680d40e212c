-- Sets of service targets missed together in a site's hour, with support and lift.
WITH r AS (SELECT s.site_id, date_trunc('hour', r.timestamp) AS hour,
                  avg(CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END) AS a,
                  avg(CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END) AS p,
                  100.0::DOUBLE * sum(rrc_connestabsucc) / nullif(sum(rrc_connestabatt), 0) AS c,
                  avg(CASE WHEN isnan(dl_throughput_mbps) THEN NULL ELSE dl_throughput_mbps END) AS t
           FROM ran_performance r JOIN cell_site s USING (cell_id) WHERE s.site_id IS NOT NULL GROUP BY 1, 2),
l AS (SELECT DISTINCT site_id, trim(transport_device_id) AS d, trim(transport_interface_id) AS i FROM cell_site),
b AS (SELECT l.site_id, date_trunc('hour', t.timestamp) AS hour, avg(CASE WHEN isnan(packet_loss_percent) THEN NULL ELSE packet_loss_percent END) AS loss
      FROM transport_perf t JOIN l ON trim(t.device_id) = l.d AND trim(t.interface_id) = l.i GROUP BY 1, 2),
m AS (SELECT (coalesce(a < 99, false))::INT + 2 * (coalesce(loss > 1, false))::INT + 4 * (coalesce(p >= 70, false))::INT
             + 8 * (coalesce(c < 95, false))::INT + 16 * (coalesce(t < 10, false))::INT AS bits FROM r LEFT JOIN b USING (site_id, hour)),
n AS (SELECT range::INT AS s FROM range(1, 32)),
k AS (SELECT s, count(*) AS site_hours FROM n JOIN m ON m.bits & n.s = n.s GROUP BY 1),
w AS (SELECT * FROM (VALUES (1, 'availability'), (2, 'backhaul'), (4, 'prb'), (8, 'rrc'), (16, 'throughput')) v(bit, name))
SELECT string_agg(w.name, '+' ORDER BY w.name) AS pattern, any_value(k.site_hours) AS site_hours,
       any_value(100.0::DOUBLE * k.site_hours / (SELECT count(*) FROM m)) AS support_pct,
       any_value(k.site_hours::DOUBLE / (SELECT count(*) FROM m)) / product(o.site_hours::DOUBLE / (SELECT count(*) FROM m)) AS lift
FROM k JOIN w ON k.s & w.bit > 0 JOIN k o ON o.s = w.bit GROUP BY k.s
