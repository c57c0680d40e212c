-- Last-24-hour KPIs on a 0.1 degree grid.
WITH w AS (SELECT * FROM ran_performance WHERE timestamp >= (SELECT max(timestamp) FROM ran_performance) - INTERVAL 24 HOUR)
SELECT floor(s.location_lat / 0.1::DOUBLE)::BIGINT AS lat_index, floor(s.location_lon / 0.1::DOUBLE)::BIGINT AS lon_index,
       count(DISTINCT w.cell_id) AS cells,
       100.0::DOUBLE * sum(rrc_connestabsucc) / nullif(sum(rrc_connestabatt), 0) AS rrc_success_rate,
       avg((CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END)) AS avg_dl_prb,
       avg((CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END)) AS avg_availability
FROM w JOIN cell_site s USING (cell_id)
WHERE s.location_lat IS NOT NULL AND s.location_lon IS NOT NULL
GROUP BY 1, 2
