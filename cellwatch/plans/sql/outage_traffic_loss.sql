-- Connection attempts lost per site in its cells' down hours, against their healthy hours at the same time of day.
WITH h AS (SELECT cell_id, date_trunc('hour', timestamp) AS hour, avg(rrc_connestabatt) AS attempts,
                  avg(CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END) AS availability
           FROM ran_performance GROUP BY 1, 2),
u AS (SELECT cell_id, hour(hour) AS at, avg(attempts) AS usual FROM h WHERE availability >= 99 GROUP BY 1, 2),
d AS (SELECT h.*, CASE WHEN h.attempts IS NOT NULL THEN u.usual END AS expected, u.usual - h.attempts AS lost
      FROM h LEFT JOIN u ON u.cell_id = h.cell_id AND u.at = hour(h.hour) WHERE h.availability < 99)
SELECT s.site_id, count(DISTINCT d.cell_id) AS cells, count(*) AS down_hours, sum(expected) AS expected_attempts,
       sum(lost) AS lost_attempts, 100.0::DOUBLE * sum(lost) / nullif(sum(expected), 0) AS lost_pct
FROM d LEFT JOIN cell_site s ON s.cell_id = d.cell_id GROUP BY 1
