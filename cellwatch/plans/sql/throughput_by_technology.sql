-- Mean throughput per technology over the last 24 hours.
WITH w AS (SELECT * FROM ran_performance WHERE timestamp >= (SELECT max(timestamp) FROM ran_performance) - INTERVAL 24 HOUR)
SELECT upper(trim(technology)) AS technology,
       avg((CASE WHEN isnan(dl_throughput_mbps) THEN NULL ELSE dl_throughput_mbps END)) AS avg_dl_throughput,
       avg((CASE WHEN isnan(ul_throughput_mbps) THEN NULL ELSE ul_throughput_mbps END)) AS avg_ul_throughput,
       count(*) AS samples
FROM w GROUP BY 1
