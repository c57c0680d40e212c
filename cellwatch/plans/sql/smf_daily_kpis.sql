-- Daily SMF KPIs from the common core fact table.
SELECT node_id, CAST(timestamp AS DATE) AS day,
       100.0::DOUBLE * sum(session_establish_successes) / nullif(sum(session_establish_attempts), 0) AS pdu_session_success_rate,
       avg(active_sessions) AS avg_active_sessions, max(active_sessions) AS max_active_sessions
FROM core_performance WHERE node_type = 'SMF' GROUP BY 1, 2
