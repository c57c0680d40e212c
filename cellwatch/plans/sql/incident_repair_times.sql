-- Mean time to repair and detect availability incidents per region.
WITH h AS (SELECT cell_id, timestamp, avg((CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END)) AS a FROM ran_performance GROUP BY 1, 2),
q AS (SELECT *, max(timestamp) OVER (PARTITION BY cell_id) AS last_ts FROM h WHERE a IS NOT NULL),
b AS (SELECT *, epoch_us(timestamp) - 3600000000 * row_number() OVER (PARTITION BY cell_id ORDER BY timestamp) AS g
      FROM q WHERE a < 99),
i AS (SELECT cell_id, min(timestamp) AS start_time, max(timestamp) + INTERVAL 1 HOUR AS end_time, count(*) AS hours,
             min(a) AS min_availability, max(timestamp) = max(last_ts) AS is_open
      FROM b GROUP BY cell_id, g),
d AS (SELECT i.cell_id, i.start_time, min(t.opened_at) AS first_at
      FROM i JOIN trouble_tickets t ON t.cell_id = i.cell_id AND t.opened_at >= i.start_time AND t.opened_at < i.end_time
      GROUP BY 1, 2)
SELECT s.region, count(*) AS incidents, count(*) FILTER (WHERE NOT is_open) AS closed_incidents,
       avg(epoch_us(end_time - i.start_time) / 3600000000.0) FILTER (WHERE NOT is_open) AS mttr_hours,
       count(d.first_at) AS detected_incidents, avg(epoch_us(d.first_at - i.start_time) / 60000000.0) AS mttd_minutes
FROM i LEFT JOIN d ON d.cell_id = i.cell_id AND d.start_time = i.start_time
       LEFT JOIN cell_site s ON s.cell_id = i.cell_id
GROUP BY s.region
