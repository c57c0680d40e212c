-- One radio row per cell and time: the loaded facts, else the raw 4G counters, else the raw 5G ones.
WITH f AS (
  SELECT timestamp, cell_id, max(upper(trim(technology))) AS technology, max(rrc_connestabatt) AS rrc_connestabatt,
         max(rrc_connestabsucc) AS rrc_connestabsucc, max(CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END) AS dl_prb_utilization,
         max(CASE WHEN isnan(ul_prb_utilization) THEN NULL ELSE ul_prb_utilization END) AS ul_prb_utilization,
         max(CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END) AS cell_availability,
         max(CASE WHEN isnan(dl_throughput_mbps) THEN NULL ELSE dl_throughput_mbps END) AS dl_throughput_mbps,
         max(CASE WHEN isnan(ul_throughput_mbps) THEN NULL ELSE ul_throughput_mbps END) AS ul_throughput_mbps,
         max(handover_attempts) AS handover_attempts, max(handover_successes) AS handover_successes,
         max(CASE WHEN isnan(erab_estabsuccrate) THEN NULL ELSE erab_estabsuccrate END) AS erab_estabsuccrate,
         max(CASE WHEN isnan(pdu_sessestabsuccrate) THEN NULL ELSE pdu_sessestabsuccrate END) AS pdu_sessestabsuccrate
  FROM ran_performance GROUP BY 1, 2),
g AS (SELECT DISTINCT timestamp, cell_id, '4G' AS technology, rrc_connestabatt, rrc_connestabsucc,
             CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END, CASE WHEN isnan(ul_prb_utilization) THEN NULL ELSE ul_prb_utilization END,
             CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END, CASE WHEN isnan(dl_throughput_cell) THEN NULL ELSE dl_throughput_cell END,
             CASE WHEN isnan(ul_throughput_cell) THEN NULL ELSE ul_throughput_cell END, NULL::BIGINT, x2_ho_execsuccnbr,
             100.0::DOUBLE * erab_estabinitsucc_nbr_qci / nullif(erab_estabinitattnbr_qci, 0), NULL::DOUBLE
      FROM enodeb_perf e WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.timestamp = e.timestamp AND f.cell_id = e.cell_id)),
h AS (SELECT DISTINCT timestamp, cell_id, '5G', rrc_connestabatt, rrc_connestabsucc,
             CASE WHEN isnan(rru_prb_used_dl) THEN NULL ELSE rru_prb_used_dl END, CASE WHEN isnan(rru_prb_used_ul) THEN NULL ELSE rru_prb_used_ul END,
             CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END, CASE WHEN isnan(drb_uethpdl) THEN NULL ELSE drb_uethpdl END,
             CASE WHEN isnan(drb_uethpul) THEN NULL ELSE drb_uethpul END, NULL::BIGINT, xn_ho_execsuccnbr, NULL::DOUBLE,
             100.0::DOUBLE * ngap_pdusessresourcesetupsucc / nullif(ngap_pdusessresourcesetupatt, 0)
      FROM gnodeb_perf e WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.timestamp = e.timestamp AND f.cell_id = e.cell_id)
                           AND NOT EXISTS (SELECT 1 FROM g WHERE g.timestamp = e.timestamp AND g.cell_id = e.cell_id))
SELECT *, 'fact' AS source FROM f UNION ALL SELECT *, 'raw' FROM g UNION ALL SELECT *, 'raw' FROM h
