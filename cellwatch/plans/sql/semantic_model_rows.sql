-- Dimensions and facts of the semantic model for every radio sample.
SELECT timestamp AS measurement_time, r.technology AS tech, r.cell_id, s.site_id, s.city, s.region,
       rrc_connestabatt AS rrc_attempts, rrc_connestabsucc AS rrc_successes, erab_estabsuccrate AS erab_rate,
       dl_prb_utilization AS dl_prb, ul_prb_utilization AS ul_prb, cell_availability AS availability,
       dl_throughput_mbps AS dl_throughput, ul_throughput_mbps AS ul_throughput,
       handover_attempts AS ho_attempts, handover_successes AS ho_successes
FROM ran_performance r LEFT JOIN cell_site s USING (cell_id)
