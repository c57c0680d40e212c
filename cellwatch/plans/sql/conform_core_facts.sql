-- Core facts in the common shape from raw MME, SGW, AMF and UPF counters.
SELECT timestamp, mme_id AS node_id, 'MME' AS node_type, '4G' AS technology, mm_attachedues AS active_sessions,
       cpu_load, NULL::DOUBLE AS memory_utilization, mm_attachatt AS registration_attempts,
       mm_attachsucc AS registration_successes, NULL::BIGINT AS session_establish_attempts,
       NULL::BIGINT AS session_establish_successes, paging_attempts,
       NULL::DOUBLE AS dl_data_volume_gb, NULL::DOUBLE AS ul_data_volume_gb
FROM mme_perf
UNION ALL
SELECT timestamp, sgw_id, 'SGW', '4G', gtp_activetunnels, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       s1u_volume_dl, s1u_volume_ul FROM sgw_perf
UNION ALL
SELECT timestamp, amf_id, 'AMF', '5G', rm_registeredues, cpu_load, NULL, rm_regatt, rm_regsucc, NULL, NULL,
       paging_attempts, NULL, NULL FROM amf_perf
UNION ALL
SELECT timestamp, upf_id, 'UPF', '5G', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       gtp_n3_octets_dl / 1e9, gtp_n3_octets_ul / 1e9 FROM upf_perf
