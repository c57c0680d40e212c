-- Valid radio rows stored per calendar date.
SELECT CAST(timestamp AS DATE) AS event_date, count(*) AS rows_stored FROM ran_performance WHERE (CASE WHEN timestamp IS NULL OR cell_id IS NULL THEN 'null_key' WHEN coalesce(length(cell_id) > 50, false) OR coalesce(length(technology) > 20, false) THEN 'too_long' WHEN coalesce(NOT isfinite(dl_prb_utilization), false) OR coalesce(NOT isfinite(ul_prb_utilization), false) OR coalesce(NOT isfinite(cell_availability), false) OR coalesce(NOT isfinite(dl_throughput_mbps), false) OR coalesce(NOT isfinite(ul_throughput_mbps), false) OR coalesce(NOT isfinite(erab_estabsuccrate), false) OR coalesce(NOT isfinite(pdu_sessestabsuccrate), false) THEN 'not_finite' END) IS NULL GROUP BY 1
