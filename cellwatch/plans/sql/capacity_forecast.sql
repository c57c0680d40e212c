-- Linear trend of daily site PRB projected 30 days ahead.
WITH d AS (SELECT s.site_id, CAST(r.timestamp AS DATE) AS day, avg((CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END)) AS y
           FROM ran_performance r JOIN cell_site s USING (cell_id) GROUP BY 1, 2),
p AS (SELECT site_id, y, (day - (SELECT min(CAST(timestamp AS DATE)) FROM ran_performance))::DOUBLE AS x FROM d WHERE y IS NOT NULL),
f AS (SELECT site_id, count(*) AS days, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, max(x) AS lx FROM p GROUP BY 1),
g AS (SELECT site_id, days, CASE WHEN days >= 2 THEN b END AS slope, CASE WHEN days >= 2 THEN a + b * lx END AS fl FROM f)
SELECT site_id, days, slope AS slope_per_day, fl + slope * 30 AS projected_prb_30d,
       CASE WHEN fl >= 70 THEN 0.0 WHEN slope IS NULL OR slope <= 0 THEN NULL ELSE (70 - fl) / slope END AS days_to_70,
       CASE WHEN fl >= 85 THEN 0.0 WHEN slope IS NULL OR slope <= 0 THEN NULL ELSE (85 - fl) / slope END AS days_to_85
FROM g
