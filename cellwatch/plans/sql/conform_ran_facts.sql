-- Radio facts in the common shape from raw 4G and 5G counters.
SELECT timestamp, cell_id, '4G' AS technology, rrc_connestabatt, rrc_connestabsucc,
       dl_prb_utilization, ul_prb_utilization, cell_availability,
       dl_throughput_cell AS dl_throughput_mbps, ul_throughput_cell AS ul_throughput_mbps,
       NULL::BIGINT AS handover_attempts, x2_ho_execsuccnbr AS handover_successes,
       100.0::DOUBLE * erab_estabinitsucc_nbr_qci / nullif(erab_estabinitattnbr_qci, 0) AS erab_estabsuccrate,
       NULL::DOUBLE AS pdu_sessestabsuccrate
FROM enodeb_perf
UNION ALL
SELECT timestamp, cell_id, '5G', rrc_connestabatt, rrc_connestabsucc, rru_prb_used_dl, rru_prb_used_ul,
       cell_availability, drb_uethpdl, drb_uethpul, NULL::BIGINT, xn_ho_execsuccnbr, NULL::DOUBLE,
       100.0::DOUBLE * ngap_pdusessresourcesetupsucc / nullif(ngap_pdusessresourcesetupatt, 0)
FROM gnodeb_perf
