-- Linear trend of each interface's daily 95th percentile inbound utilization, with days until 80 percent.
WITH v AS (SELECT device_id, interface_id, CAST(timestamp AS DATE) AS day, bandwidth_utilization_in AS x
           FROM transport_perf WHERE isfinite(bandwidth_utilization_in)),
r AS (SELECT *, row_number() OVER (PARTITION BY device_id, interface_id, day ORDER BY x) AS k,
             count(*) OVER (PARTITION BY device_id, interface_id, day) AS n FROM v),
d AS (SELECT device_id, interface_id, day, max(x) FILTER (WHERE k = ceil(0.95 * n)) AS y
      FROM r GROUP BY 1, 2, 3),
f AS (SELECT device_id, interface_id, count(*) AS days, max(day) AS last_day, arg_max(y, day) AS last_y,
             regr_slope(y, (day - DATE '1970-01-01')::DOUBLE) AS b,
             regr_intercept(y, (day - DATE '1970-01-01')::DOUBLE) AS a,
             max((day - DATE '1970-01-01')::DOUBLE) AS lx
      FROM d WHERE y IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, CASE WHEN days >= 2 THEN b END AS slope, CASE WHEN days >= 2 THEN a + b * lx END AS fl FROM f)
SELECT device_id, interface_id, days, last_day, last_y AS last_p95_util_in, slope AS slope_per_day,
       fl + slope * 30 AS projected_p95_30d,
       CASE WHEN fl >= 80 THEN 0.0 WHEN slope IS NULL OR slope <= 0 THEN NULL ELSE (80 - fl) / slope END AS days_to_80
FROM g
