-- Rows read, loaded and rejected per table.
SELECT 'cell_site' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM (SELECT CASE WHEN cell_id IS NULL THEN 'null_key' WHEN coalesce(length(cell_id) > 50, false) OR coalesce(length(site_id) > 50, false) OR coalesce(length(node_id) > 50, false) OR coalesce(length(technology) > 20, false) OR coalesce(length(transport_device_id) > 50, false) OR coalesce(length(transport_interface_id) > 50, false) OR coalesce(length(region) > 50, false) OR coalesce(length(city) > 100, false) OR coalesce(length(status) > 20, false) THEN 'too_long' WHEN coalesce(NOT isfinite(location_lat), false) OR coalesce(NOT isfinite(location_lon), false) THEN 'not_finite' END AS reason FROM cell_site)
UNION ALL
SELECT 'network_element' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM (SELECT CASE WHEN element_id IS NULL THEN 'null_key' WHEN coalesce(length(element_id) > 50, false) OR coalesce(length(element_type) > 50, false) OR coalesce(length(element_subtype) > 50, false) OR coalesce(length(vendor) > 50, false) OR coalesce(length(software_version) > 50, false) OR coalesce(length(hardware_model) > 100, false) OR coalesce(length(region) > 50, false) OR coalesce(length(status) > 20, false) THEN 'too_long' WHEN coalesce(NOT isfinite(location_lat), false) OR coalesce(NOT isfinite(location_lon), false) OR coalesce(NOT isfinite(capacity_rating), false) THEN 'not_finite' END AS reason FROM network_element)
UNION ALL
SELECT 'ran_performance' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM (SELECT CASE WHEN timestamp IS NULL OR cell_id IS NULL THEN 'null_key' WHEN coalesce(length(cell_id) > 50, false) OR coalesce(length(technology) > 20, false) THEN 'too_long' WHEN coalesce(NOT isfinite(dl_prb_utilization), false) OR coalesce(NOT isfinite(ul_prb_utilization), false) OR coalesce(NOT isfinite(cell_availability), false) OR coalesce(NOT isfinite(dl_throughput_mbps), false) OR coalesce(NOT isfinite(ul_throughput_mbps), false) OR coalesce(NOT isfinite(erab_estabsuccrate), false) OR coalesce(NOT isfinite(pdu_sessestabsuccrate), false) THEN 'not_finite' END AS reason FROM ran_performance)
UNION ALL
SELECT 'enodeb_perf' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM (SELECT CASE WHEN timestamp IS NULL OR cell_id IS NULL THEN 'null_key' WHEN coalesce(length(enodeb_id) > 50, false) OR coalesce(length(vendor) > 50, false) OR coalesce(length(cell_id) > 50, false) THEN 'too_long' WHEN coalesce(NOT isfinite(dl_prb_utilization), false) OR coalesce(NOT isfinite(ul_prb_utilization), false) OR coalesce(NOT isfinite(dl_throughput_cell), false) OR coalesce(NOT isfinite(ul_throughput_cell), false) OR coalesce(NOT isfinite(cell_availability), false) THEN 'not_finite' END AS reason FROM enodeb_perf)
UNION ALL
SELECT 'gnodeb_perf' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM (SELECT CASE WHEN timestamp IS NULL OR cell_id IS NULL THEN 'null_key' WHEN coalesce(length(gnodeb_id) > 50, false) OR coalesce(length(vendor) > 50, false) OR coalesce(length(cell_id) > 50, false) THEN 'too_long' WHEN coalesce(NOT isfinite(rru_prb_used_dl), false) OR coalesce(NOT isfinite(rru_prb_used_ul), false) OR coalesce(NOT isfinite(drb_uethpdl), false) OR coalesce(NOT isfinite(drb_uethpul), false) OR coalesce(NOT isfinite(cell_availability), false) THEN 'not_finite' END AS reason FROM gnodeb_perf)
UNION ALL
SELECT 'core_performance' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM (SELECT CASE WHEN timestamp IS NULL OR node_id IS NULL THEN 'null_key' WHEN coalesce(length(node_id) > 50, false) OR coalesce(length(node_type) > 50, false) OR coalesce(length(technology) > 20, false) THEN 'too_long' WHEN coalesce(NOT isfinite(cpu_load), false) OR coalesce(NOT isfinite(memory_utilization), false) OR coalesce(NOT isfinite(dl_data_volume_gb), false) OR coalesce(NOT isfinite(ul_data_volume_gb), false) THEN 'not_finite' END AS reason FROM core_performance)
UNION ALL
SELECT 'mme_perf' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM (SELECT CASE WHEN timestamp IS NULL OR mme_id IS NULL THEN 'null_key' WHEN coalesce(length(mme_id) > 50, false) OR coalesce(length(vendor) > 50, false) THEN 'too_long' WHEN coalesce(NOT isfinite(cpu_load), false) THEN 'not_finite' END AS reason FROM mme_perf)
UNION ALL
SELECT 'sgw_perf' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM (SELECT CASE WHEN timestamp IS NULL OR sgw_id IS NULL THEN 'null_key' WHEN coalesce(length(sgw_id) > 50, false) THEN 'too_long' WHEN coalesce(NOT isfinite(gtp_dl_throughput), false) OR coalesce(NOT isfinite(gtp_ul_throughput), false) OR coalesce(NOT isfinite(s1u_volume_dl), false) OR coalesce(NOT isfinite(s1u_volume_ul), false) OR coalesce(NOT isfinite(s5s8_volume_dl), false) THEN 'not_finite' END AS reason FROM sgw_perf)
UNION ALL
SELECT 'amf_perf' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM (SELECT CASE WHEN timestamp IS NULL OR amf_id IS NULL THEN 'null_key' WHEN coalesce(length(amf_id) > 50, false) OR coalesce(length(vendor) > 50, false) THEN 'too_long' WHEN coalesce(NOT isfinite(cpu_load), false) THEN 'not_finite' END AS reason FROM amf_perf)
UNION ALL
SELECT 'upf_perf' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM (SELECT CASE WHEN timestamp IS NULL OR upf_id IS NULL THEN 'null_key' WHEN coalesce(length(upf_id) > 50, false) THEN 'too_long' WHEN coalesce(NOT isfinite(gtp_n3_octets_dl), false) OR coalesce(NOT isfinite(gtp_n3_octets_ul), false) OR coalesce(NOT isfinite(gtp_n3_packets_dl), false) OR coalesce(NOT isfinite(gtp_n3_packets_ul), false) OR coalesce(NOT isfinite(n6_throughput_dl), false) OR coalesce(NOT isfinite(n6_throughput_ul), false) OR coalesce(NOT isfinite(packet_loss_rate_ul), false) THEN 'not_finite' END AS reason FROM upf_perf)
UNION ALL
SELECT 'transport_perf' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM (SELECT CASE WHEN timestamp IS NULL OR device_id IS NULL OR interface_id IS NULL THEN 'null_key' WHEN coalesce(length(device_id) > 50, false) OR coalesce(length(interface_id) > 50, false) THEN 'too_long' WHEN coalesce(NOT isfinite(bandwidth_utilization_in), false) OR coalesce(NOT isfinite(bandwidth_utilization_out), false) OR coalesce(NOT isfinite(latency_ms), false) OR coalesce(NOT isfinite(jitter_ms), false) OR coalesce(NOT isfinite(packet_loss_percent), false) OR coalesce(NOT isfinite(cpu_load), false) THEN 'not_finite' END AS reason FROM transport_perf)
UNION ALL
SELECT 'trouble_tickets' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM (SELECT CASE WHEN ticket_id IS NULL THEN 'null_key' WHEN coalesce(length(cell_id) > 50, false) OR coalesce(length(team) > 50, false) THEN 'too_long' WHEN false THEN 'not_finite' END AS reason FROM trouble_tickets)
