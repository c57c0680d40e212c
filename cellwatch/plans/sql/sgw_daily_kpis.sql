-- Daily SGW KPIs.
SELECT sgw_id, CAST(timestamp AS DATE) AS day, avg(gtp_activetunnels) AS avg_active_tunnels,
       max(gtp_activetunnels) AS max_active_tunnels, avg(gtp_dl_throughput) AS avg_dl_throughput,
       avg(gtp_ul_throughput) AS avg_ul_throughput, sum(s1u_volume_dl) AS s1u_dl_volume,
       sum(s1u_volume_ul) AS s1u_ul_volume, sum(s5s8_volume_dl) AS s5s8_dl_volume
FROM sgw_perf GROUP BY 1, 2
