-- Runs of consecutive hours under 99 percent availability per cell.
WITH h AS (SELECT cell_id, timestamp, avg((CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END)) AS a FROM ran_performance GROUP BY 1, 2),
q AS (SELECT *, max(timestamp) OVER (PARTITION BY cell_id) AS last_ts FROM h WHERE a IS NOT NULL),
b AS (SELECT *, epoch_us(timestamp) - 3600000000 * row_number() OVER (PARTITION BY cell_id ORDER BY timestamp) AS g
      FROM q WHERE a < 99),
i AS (SELECT cell_id, min(timestamp) AS start_time, max(timestamp) + INTERVAL 1 HOUR AS end_time, count(*) AS hours,
             min(a) AS min_availability, max(timestamp) = max(last_ts) AS is_open
      FROM b GROUP BY cell_id, g)
SELECT * FROM i
