-- Radio keys seen more than once, with the number of distinct versions.
WITH v AS (SELECT cell_id, timestamp, count(*) AS n FROM ran_performance GROUP BY timestamp, cell_id, technology, rrc_connestabatt, rrc_connestabsucc, dl_prb_utilization, ul_prb_utilization, cell_availability, dl_throughput_mbps, ul_throughput_mbps, handover_attempts, handover_successes, erab_estabsuccrate, pdu_sessestabsuccrate)
SELECT cell_id, timestamp, sum(n)::BIGINT AS rows, count(*) AS versions FROM v GROUP BY 1, 2 HAVING sum(n) > 1
