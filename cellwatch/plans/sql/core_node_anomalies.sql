-- Core node CPU load and registration success more than three deviations from the node's trailing week.
WITH s AS (SELECT node_type, node_id, timestamp, 'cpu_load' AS metric, cpu_load::DOUBLE AS x FROM core_performance
           UNION ALL
           SELECT node_type, node_id, timestamp, 'registration_success_rate',
                  CASE WHEN registration_attempts <> 0 THEN registration_successes * 100.0 / registration_attempts END
           FROM core_performance),
v AS (SELECT * FROM s WHERE isfinite(x)),
k AS (SELECT DISTINCT node_type, node_id, metric, timestamp FROM v),
b AS (SELECT k.node_type, k.node_id, k.metric, k.timestamp, count(v.x) AS n, avg(v.x) AS m,
             stddev_samp(v.x) AS sd, min(v.x) AS lo, max(v.x) AS hi
      FROM k JOIN v ON v.node_type = k.node_type AND v.node_id = k.node_id AND v.metric = k.metric
                   AND v.timestamp >= k.timestamp - INTERVAL 168 HOUR AND v.timestamp < k.timestamp
      GROUP BY 1, 2, 3, 4)
SELECT v.node_type, v.node_id, v.timestamp, v.metric, v.x AS value, b.m AS baseline_mean, b.sd AS baseline_sd,
       (v.x - b.m) / b.sd AS z_score
FROM v JOIN b USING (node_type, node_id, metric, timestamp)
WHERE b.n >= 24 AND b.hi > b.lo AND abs((v.x - b.m) / b.sd) > 3
