-- Daily downtime minutes per cell from hourly availability.
WITH h AS (SELECT cell_id, timestamp, avg(CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END) AS raw
           FROM ran_performance GROUP BY 1, 2),
c AS (SELECT *, CASE WHEN raw < 0 THEN 0 WHEN raw > 100 THEN 100 ELSE raw END AS a FROM h)
SELECT cell_id, CAST(timestamp AS DATE) AS day, count(a) AS hours_reported, avg(a) AS avg_availability,
       sum((100 - a) * 0.6::DOUBLE) AS downtime_minutes
FROM c GROUP BY 1, 2
