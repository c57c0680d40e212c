-- Radio KPIs by radio node vendor and software version.
SELECT upper(trim(e.vendor)) AS vendor, e.software_version, count(DISTINCT r.cell_id) AS cells,
       100.0::DOUBLE * sum(rrc_connestabsucc) / nullif(sum(rrc_connestabatt), 0) AS rrc_success_rate,
       avg((CASE WHEN isnan(dl_throughput_mbps) THEN NULL ELSE dl_throughput_mbps END)) AS avg_dl_throughput, avg((CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END)) AS avg_availability
FROM ran_performance r LEFT JOIN cell_site s ON s.cell_id = r.cell_id
     LEFT JOIN network_element e ON e.element_id = s.node_id
GROUP BY 1, 2
