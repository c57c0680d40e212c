-- Daily attempts per cell: fact table against raw counters.
WITH f AS (SELECT cell_id, CAST(timestamp AS DATE) AS day, sum(rrc_connestabatt)::BIGINT AS fact_attempts
           FROM ran_performance GROUP BY 1, 2),
r AS (SELECT cell_id, CAST(timestamp AS DATE) AS day, sum(rrc_connestabatt)::BIGINT AS raw_attempts
      FROM (SELECT cell_id, timestamp, rrc_connestabatt FROM enodeb_perf
            UNION ALL SELECT cell_id, timestamp, rrc_connestabatt FROM gnodeb_perf) GROUP BY 1, 2)
SELECT coalesce(f.cell_id, r.cell_id) AS cell_id, coalesce(f.day, r.day) AS day, fact_attempts, raw_attempts,
       fact_attempts - raw_attempts AS difference
FROM f FULL OUTER JOIN r ON f.cell_id = r.cell_id AND f.day = r.day
