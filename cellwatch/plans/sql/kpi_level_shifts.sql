-- The best split of every cell's daily KPIs into two levels, from the variances of all possible parts.
WITH d AS (SELECT cell_id, timestamp::DATE AS day, 100.0::DOUBLE * sum(rrc_connestabsucc) / nullif(sum(rrc_connestabatt), 0) AS rrc_success_rate,
                  avg(CASE WHEN isnan(dl_prb_utilization) THEN NULL ELSE dl_prb_utilization END) AS avg_dl_prb,
                  avg(CASE WHEN isnan(dl_throughput_mbps) THEN NULL ELSE dl_throughput_mbps END) AS avg_dl_throughput,
                  avg(CASE WHEN isnan(cell_availability) THEN NULL ELSE cell_availability END) AS avg_availability
           FROM ran_performance GROUP BY 1, 2),
v AS (SELECT cell_id, day, 'rrc_success_rate' AS kpi, rrc_success_rate AS value FROM d UNION ALL SELECT cell_id, day, 'avg_dl_prb', avg_dl_prb FROM d
      UNION ALL SELECT cell_id, day, 'avg_dl_throughput', avg_dl_throughput FROM d UNION ALL SELECT cell_id, day, 'avg_availability', avg_availability FROM d),
n AS (SELECT *, row_number() OVER (PARTITION BY cell_id, kpi ORDER BY day) AS k, count(*) OVER (PARTITION BY cell_id, kpi) AS n FROM v WHERE value IS NOT NULL),
s AS (SELECT a.cell_id, a.kpi, a.k, min(a.n) AS n, min(CASE WHEN b.k >= a.k THEN b.day END) AS shift_date,
             avg(CASE WHEN b.k < a.k THEN b.value END) AS before_mean, avg(CASE WHEN b.k >= a.k THEN b.value END) AS after_mean,
             (a.k - 1) * var_pop(CASE WHEN b.k < a.k THEN b.value END) + (min(a.n) - a.k + 1) * var_pop(CASE WHEN b.k >= a.k THEN b.value END) AS rest,
             min(b.value) < max(b.value) AS changes
      FROM n a JOIN n b USING (cell_id, kpi) WHERE a.k > 7 AND a.n - a.k >= 6 GROUP BY 1, 2, 3),
b AS (SELECT *, row_number() OVER (PARTITION BY cell_id, kpi ORDER BY CASE WHEN changes THEN round(rest, 9) END, k) AS place FROM s)
SELECT cell_id, kpi, CASE WHEN changes THEN shift_date END AS shift_date, before_mean, after_mean, sqrt(rest / (n - 2)) AS spread,
       changes AND abs(after_mean - before_mean) > 3 * sqrt(rest / (n - 2)) AS is_shift
FROM b WHERE place = 1
