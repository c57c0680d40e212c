-- Daily UPF volume: common core fact table against raw octets.
WITH f AS (SELECT node_id, CAST(timestamp AS DATE) AS day, sum(dl_data_volume_gb) AS fact_dl_gb
           FROM core_performance WHERE node_type = 'UPF' GROUP BY 1, 2),
r AS (SELECT upf_id AS node_id, CAST(timestamp AS DATE) AS day, sum(gtp_n3_octets_dl / 1e9) AS raw_dl_gb
      FROM upf_perf GROUP BY 1, 2)
SELECT coalesce(f.node_id, r.node_id) AS node_id, coalesce(f.day, r.day) AS day, fact_dl_gb, raw_dl_gb,
       fact_dl_gb - raw_dl_gb AS difference_gb
FROM f FULL OUTER JOIN r ON f.node_id = r.node_id AND f.day = r.day
