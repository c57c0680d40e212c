-- Daily handover volume and success per site.
SELECT s.site_id, CAST(r.timestamp AS DATE) AS day,
       sum(handover_attempts)::BIGINT AS ho_attempts, sum(handover_successes)::BIGINT AS ho_successes,
       100.0::DOUBLE * sum(handover_successes) / nullif(sum(handover_attempts), 0) AS ho_success_rate
FROM ran_performance r JOIN cell_site s USING (cell_id)
GROUP BY 1, 2
