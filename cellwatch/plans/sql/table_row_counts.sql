-- Row count of each network table, by table name.
SELECT 'cell_site' AS table_name, count(*) AS record_count FROM cell_site
UNION ALL
SELECT 'network_element' AS table_name, count(*) AS record_count FROM network_element
UNION ALL
SELECT 'ran_performance' AS table_name, count(*) AS record_count FROM ran_performance
UNION ALL
SELECT 'enodeb_perf' AS table_name, count(*) AS record_count FROM enodeb_perf
UNION ALL
SELECT 'gnodeb_perf' AS table_name, count(*) AS record_count FROM gnodeb_perf
UNION ALL
SELECT 'core_performance' AS table_name, count(*) AS record_count FROM core_performance
UNION ALL
SELECT 'mme_perf' AS table_name, count(*) AS record_count FROM mme_perf
UNION ALL
SELECT 'sgw_perf' AS table_name, count(*) AS record_count FROM sgw_perf
UNION ALL
SELECT 'amf_perf' AS table_name, count(*) AS record_count FROM amf_perf
UNION ALL
SELECT 'upf_perf' AS table_name, count(*) AS record_count FROM upf_perf
UNION ALL
SELECT 'transport_perf' AS table_name, count(*) AS record_count FROM transport_perf
UNION ALL
SELECT 'trouble_tickets' AS table_name, count(*) AS record_count FROM trouble_tickets
ORDER BY table_name
