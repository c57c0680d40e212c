-- Each backhaul device's failure: what is lost, and where the load of its sites goes, from all distances.
WITH r AS (SELECT cell_id, CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END AS prb, rrc_connestabatt AS attempts
           FROM ran_performance WHERE timestamp >= (SELECT max(timestamp) FROM ran_performance) - INTERVAL 24 HOUR),
u AS (SELECT site_id, avg(prb) AS prb FROM cell_site LEFT JOIN r USING (cell_id) GROUP BY 1),
p AS (SELECT site_id, avg(location_lat) AS lat, avg(location_lon) AS lon FROM cell_site
      WHERE location_lat IS NOT NULL AND location_lon IS NOT NULL GROUP BY 1),
x AS (SELECT * FROM u LEFT JOIN p USING (site_id)),
c AS (SELECT trim(transport_device_id) AS device_id, cell_id, site_id FROM cell_site WHERE trim(transport_device_id) <> ''),
l AS (SELECT device_id, count(DISTINCT cell_id) AS cells, count(DISTINCT site_id) AS sites, coalesce(sum(attempts), 0)::BIGINT AS lost_attempts
      FROM c LEFT JOIN r USING (cell_id) GROUP BY 1),
d AS (SELECT DISTINCT device_id, site_id FROM c),
n AS (SELECT d.device_id, d.site_id, coalesce(s.prb, 0) AS moved, o.site_id AS other, o.prb,
             2 * 6371 * asin(sqrt(pow(sin(radians(o.lat - s.lat) / 2), 2)
             + cos(radians(s.lat)) * cos(radians(o.lat)) * pow(sin(radians(o.lon - s.lon) / 2), 2))) AS km
      FROM d JOIN x s USING (site_id) JOIN x o ON o.prb IS NOT NULL AND (d.device_id, o.site_id) NOT IN (SELECT (device_id, site_id) FROM d)),
t AS (SELECT * FROM n WHERE km <= 5 QUALIFY row_number() OVER (PARTITION BY device_id, site_id ORDER BY km, other) = 1),
g AS (SELECT device_id, other, count(*) AS served, any_value(prb) + sum(moved) AS load FROM t GROUP BY 1, 2),
e AS (SELECT device_id, sum(served) AS served, count(*) FILTER (load > 85) AS overloaded, max(load) AS highest_prb FROM g GROUP BY 1)
SELECT device_id, cells, sites, lost_attempts, (sites - coalesce(served, 0))::BIGINT AS stranded_sites,
       coalesce(overloaded, 0) AS overloaded_sites, highest_prb
FROM l LEFT JOIN e USING (device_id)
