-- Polls present, missing, timed out and repeated per interface and day.
WITH p AS (SELECT device_id, interface_id, timestamp, count(*) AS n,
                  bool_and(bandwidth_utilization_in IS NULL AND bandwidth_utilization_out IS NULL
                           AND interface_discards_in IS NULL AND interface_errors_out IS NULL AND latency_ms IS NULL
                           AND jitter_ms IS NULL AND packet_loss_percent IS NULL AND cpu_load IS NULL) AS dead
           FROM transport_perf GROUP BY 1, 2, 3)
SELECT device_id, interface_id, CAST(timestamp AS DATE) AS day, count(*) AS polls_present,
       96 - count(*) AS polls_missing, count(*) FILTER (WHERE dead) AS timed_out, sum(n)::BIGINT - count(*) AS extra_rows
FROM p GROUP BY 1, 2, 3
