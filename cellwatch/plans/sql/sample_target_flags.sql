-- Each sample of the last 24 hours against the four targets.
WITH w AS (SELECT * FROM ran_performance WHERE timestamp >= (SELECT max(timestamp) FROM ran_performance) - INTERVAL 24 HOUR)
SELECT timestamp, cell_id,
       100.0::DOUBLE * rrc_connestabsucc / nullif(rrc_connestabatt, 0) >= 95 AS rrc_ok,
       (CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END) < 70 AS prb_ok,
       (CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END) >= 99 AS availability_ok,
       (CASE WHEN isnan(dl_throughput_mbps) THEN NULL ELSE dl_throughput_mbps END) >= 10 AS throughput_ok
FROM w
