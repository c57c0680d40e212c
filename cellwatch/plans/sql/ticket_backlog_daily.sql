-- Tickets open at the end of each day per team.
WITH t AS (SELECT DISTINCT ticket_id, upper(trim(team)) AS team, opened_at,
                  CASE WHEN resolved_at >= opened_at THEN resolved_at END AS resolved_at FROM trouble_tickets),
d AS (SELECT CAST(unnest(generate_series(min(opened_at)::DATE, max(opened_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
      FROM trouble_tickets)
SELECT d.day, t.team, count(*) AS open_tickets
FROM d JOIN t ON t.opened_at < d.day + INTERVAL 1 DAY AND (t.resolved_at IS NULL OR t.resolved_at >= d.day + INTERVAL 1 DAY)
GROUP BY 1, 2
