-- Daily UPF KPIs.
SELECT upf_id, CAST(timestamp AS DATE) AS day, sum(gtp_n3_octets_dl) AS dl_octets, sum(gtp_n3_octets_ul) AS ul_octets,
       sum(gtp_n3_packets_dl) AS dl_packets, sum(gtp_n3_packets_ul) AS ul_packets,
       sum(gtp_n3_octets_dl) / nullif(sum(gtp_n3_packets_dl), 0) AS avg_dl_packet_bytes,
       avg(n6_throughput_dl) AS avg_n6_dl_throughput, avg(n6_throughput_ul) AS avg_n6_ul_throughput,
       avg(packet_loss_rate_ul) AS avg_ul_loss_rate
FROM upf_perf GROUP BY 1, 2
