-- Nearest-rank 95th percentile of inbound utilization per interface and day.
WITH v AS (SELECT device_id, interface_id, CAST(timestamp AS DATE) AS day, bandwidth_utilization_in AS x
           FROM transport_perf WHERE isfinite(bandwidth_utilization_in)),
r AS (SELECT *, row_number() OVER (PARTITION BY device_id, interface_id, day ORDER BY x) AS k,
             count(*) OVER (PARTITION BY device_id, interface_id, day) AS n FROM v)
SELECT device_id, interface_id, day, max(n) AS samples, max(x) FILTER (WHERE k = ceil(0.95 * n)) AS p95_util_in,
       max(x) AS max_util_in
FROM r GROUP BY 1, 2, 3
