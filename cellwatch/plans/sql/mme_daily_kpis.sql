-- Daily MME KPIs.
SELECT mme_id, CAST(timestamp AS DATE) AS day,
       100.0::DOUBLE * sum(mm_attachsucc) / nullif(sum(mm_attachatt), 0) AS attach_success_rate, 100.0::DOUBLE * sum(mm_tau_succ) / nullif(sum(mm_tau_att), 0) AS tau_success_rate,
       100.0::DOUBLE * sum(s6a_authinfosucc) / nullif(sum(s6a_authinforeq), 0) AS auth_success_rate,
       avg(mm_attachedues) AS avg_attached_ues, max(mm_attachedues) AS max_attached_ues,
       avg(cpu_load) AS avg_cpu, max(cpu_load) AS max_cpu, sum(paging_attempts)::BIGINT AS paging_attempts
FROM mme_perf GROUP BY 1, 2
