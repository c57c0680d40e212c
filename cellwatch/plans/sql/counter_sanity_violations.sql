-- Rows breaking each counter sanity rule.
WITH r AS (SELECT *, CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END AS dp,
                  CASE WHEN isnan(ul_prb_utilization) THEN NULL ELSE ul_prb_utilization END AS up,
                  CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END AS av
           FROM ran_performance),
t AS (SELECT * FROM transport_perf)
SELECT 'ran_performance' AS table_name, 'rrc_success_over_attempts' AS rule, count(*) FILTER (WHERE rrc_connestabsucc > rrc_connestabatt) AS violating_rows FROM r
UNION ALL SELECT 'ran_performance', 'ho_success_over_attempts', count(*) FILTER (WHERE handover_successes > handover_attempts) FROM r
UNION ALL SELECT 'ran_performance', 'prb_out_of_range', count(*) FILTER (WHERE dp < 0 OR dp > 100 OR up < 0 OR up > 100) FROM r
UNION ALL SELECT 'ran_performance', 'availability_out_of_range', count(*) FILTER (WHERE av < 0 OR av > 100) FROM r
UNION ALL SELECT 'ran_performance', 'not_finite', count(*) FILTER (WHERE NOT isfinite(dl_prb_utilization) OR NOT isfinite(ul_prb_utilization)
        OR NOT isfinite(cell_availability) OR NOT isfinite(dl_throughput_mbps) OR NOT isfinite(ul_throughput_mbps)
        OR NOT isfinite(erab_estabsuccrate) OR NOT isfinite(pdu_sessestabsuccrate)) FROM r
UNION ALL SELECT 'ran_performance', 'negative_counter', count(*) FILTER (WHERE rrc_connestabatt < 0 OR rrc_connestabsucc < 0
        OR handover_attempts < 0 OR handover_successes < 0) FROM r
UNION ALL SELECT 'transport_perf', 'utilization_out_of_range', count(*) FILTER (WHERE bandwidth_utilization_in < 0 OR bandwidth_utilization_in > 100
        OR bandwidth_utilization_out < 0 OR bandwidth_utilization_out > 100) FROM t
UNION ALL SELECT 'transport_perf', 'negative_counter', count(*) FILTER (WHERE interface_discards_in < 0 OR interface_errors_out < 0) FROM t
UNION ALL SELECT 'transport_perf', 'all_measures_null', count(*) FILTER (WHERE bandwidth_utilization_in IS NULL AND bandwidth_utilization_out IS NULL
        AND interface_discards_in IS NULL AND interface_errors_out IS NULL AND latency_ms IS NULL AND jitter_ms IS NULL
        AND packet_loss_percent IS NULL AND cpu_load IS NULL) FROM t
