-- The three nearest sites with room within 5 km of each congested site, from all distances.
WITH m AS (SELECT s.site_id, hour(r.timestamp) AS hour, avg(CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END) AS prb
           FROM ran_performance r JOIN cell_site s USING (cell_id) WHERE s.site_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT site_id, max(prb) AS busy FROM m GROUP BY 1),
p AS (SELECT site_id, avg(location_lat) AS lat, avg(location_lon) AS lon FROM cell_site
      WHERE location_lat IS NOT NULL AND location_lon IS NOT NULL GROUP BY 1),
x AS (SELECT * FROM b LEFT JOIN p USING (site_id)),
d AS (SELECT c.site_id, o.site_id AS other, o.busy, 2 * 6371 * asin(sqrt(pow(sin(radians(o.lat - c.lat) / 2), 2)
             + cos(radians(c.lat)) * cos(radians(o.lat)) * pow(sin(radians(o.lon - c.lon) / 2), 2))) AS km
      FROM x c JOIN x o ON c.busy > 70 AND o.busy < 70),
n AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY km, other) AS rank FROM d WHERE km <= 5)
SELECT c.site_id, coalesce(n.rank, 1)::INTEGER AS rank, c.busy AS busy_hour_prb, n.other AS relief_site_id,
       n.busy AS relief_busy_hour_prb, n.km AS distance_km
FROM x c LEFT JOIN n ON n.site_id = c.site_id AND n.rank <= 3 WHERE c.busy > 70
