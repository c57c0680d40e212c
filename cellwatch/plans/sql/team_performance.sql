-- Tickets opened and resolved, resolution time and share on target per team.
WITH t AS (SELECT DISTINCT ticket_id, upper(trim(team)) AS team, opened_at,
                  CASE WHEN resolved_at >= opened_at THEN epoch_us(resolved_at - opened_at) / 60000000.0 END AS m
           FROM trouble_tickets)
SELECT team, count(*) AS opened, count(m) AS resolved, avg(m) AS mean_resolution_minutes,
       100.0::DOUBLE * count(*) FILTER (WHERE m <= 240) / nullif(count(m), 0) AS on_target_pct
FROM t GROUP BY team
