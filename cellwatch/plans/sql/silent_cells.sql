-- Active cells without a sample in the last 24 hours.
WITH l AS (SELECT cell_id, max(timestamp) AS last_seen FROM ran_performance GROUP BY 1)
SELECT s.cell_id, s.site_id, l.last_seen
FROM cell_site s LEFT JOIN l USING (cell_id)
WHERE lower(trim(s.status)) = 'active'
  AND (l.last_seen IS NULL OR l.last_seen < (SELECT max(timestamp) FROM ran_performance) - INTERVAL 24 HOUR)
