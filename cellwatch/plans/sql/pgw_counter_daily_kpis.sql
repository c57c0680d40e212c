-- Daily PGW KPIs from the raw counters.
SELECT pgw_id, CAST(timestamp AS DATE) AS day,
       100.0::DOUBLE * sum(sm_pdnconnestabsucc) / nullif(sum(sm_pdnconnestabatt), 0) AS connection_success_rate,
       avg(sm_activepdnsessions) AS avg_active_sessions, max(sm_activepdnsessions) AS max_active_sessions,
       sum(CASE WHEN isnan(sgi_volume_dl) THEN NULL ELSE sgi_volume_dl END) AS sgi_dl_volume,
       sum(CASE WHEN isnan(sgi_volume_ul) THEN NULL ELSE sgi_volume_ul END) AS sgi_ul_volume,
       sum(CASE WHEN isnan(apn_data_volume) THEN NULL ELSE apn_data_volume END) AS apn_volume
FROM pgw_perf GROUP BY 1, 2
