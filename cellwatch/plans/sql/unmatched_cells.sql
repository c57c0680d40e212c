-- Cells with counters but no inventory row, and inventory cells without counters.
SELECT cell_id, 'no_site_row' AS side, count(*) AS fact_rows FROM ran_performance
WHERE cell_id NOT IN (SELECT cell_id FROM cell_site WHERE cell_id IS NOT NULL) GROUP BY cell_id
UNION ALL
SELECT cell_id, 'no_facts', 0 FROM cell_site
WHERE cell_id IS NOT NULL AND cell_id NOT IN (SELECT cell_id FROM ran_performance)
