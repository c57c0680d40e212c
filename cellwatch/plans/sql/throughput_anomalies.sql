-- Samples more than three deviations from their cell's trailing week.
WITH v AS (SELECT cell_id, timestamp, dl_throughput_mbps AS x FROM ran_performance WHERE isfinite(dl_throughput_mbps)),
k AS (SELECT DISTINCT cell_id, timestamp FROM v),
b AS (SELECT k.cell_id, k.timestamp, count(v.x) AS n, avg(v.x) AS m, stddev_samp(v.x) AS s, min(v.x) AS lo, max(v.x) AS hi
      FROM k JOIN v ON v.cell_id = k.cell_id AND v.timestamp >= k.timestamp - INTERVAL 168 HOUR AND v.timestamp < k.timestamp
      GROUP BY 1, 2)
SELECT v.cell_id, v.timestamp, v.x AS dl_throughput_mbps, b.m AS baseline_mean, b.s AS baseline_sd,
       (v.x - b.m) / b.s AS z_score
FROM v JOIN b USING (cell_id, timestamp)
WHERE b.n >= 24 AND b.hi > b.lo AND abs((v.x - b.m) / b.s) > 3
