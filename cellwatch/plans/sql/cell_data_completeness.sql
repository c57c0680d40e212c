-- Hourly samples present, missing and repeated per cell.
WITH e AS (SELECT date_diff('hour', min(timestamp), max(timestamp)) + 1 AS expected_hours FROM ran_performance),
c AS (SELECT cell_id, count(DISTINCT timestamp) AS present_hours, count(*) AS rows FROM ran_performance GROUP BY 1)
SELECT cell_id, expected_hours::BIGINT AS expected_hours, present_hours, expected_hours - present_hours AS missing_hours,
       100.0::DOUBLE * present_hours / expected_hours AS completeness_pct, rows - present_hours AS extra_rows
FROM c, e
