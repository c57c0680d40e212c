-- Five cells with the lowest connection success per region.
WITH c AS (SELECT cell_id, 100.0::DOUBLE * sum(rrc_connestabsucc) / nullif(sum(rrc_connestabatt), 0) AS r
           FROM ran_performance GROUP BY cell_id),
g AS (SELECT s.region, c.cell_id, c.r FROM c LEFT JOIN cell_site s USING (cell_id) WHERE c.r IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY r, cell_id) AS rnk FROM g)
SELECT region, rnk::INTEGER AS rank, cell_id, r AS rrc_success_rate FROM k WHERE rnk <= 5
