-- Daily SMF KPIs from the raw counters.
SELECT smf_id, CAST(timestamp AS DATE) AS day,
       100.0::DOUBLE * sum(sm_pdusessestabsucc) / nullif(sum(sm_pdusessestabatt), 0) AS pdu_session_success_rate,
       100.0::DOUBLE * sum(n4_sessestabsucc) / nullif(sum(n4_sessestabreq), 0) AS n4_session_success_rate,
       avg(sm_activepdusessions) AS avg_active_sessions, max(sm_activepdusessions) AS max_active_sessions
FROM smf_perf GROUP BY 1, 2
