-- Hourly share of service delivered by radio, backhaul and core per technology.
WITH r AS (SELECT date_trunc('hour', timestamp) AS hour, upper(trim(technology)) AS technology,
                  100.0::DOUBLE * sum(rrc_connestabsucc) / nullif(sum(rrc_connestabatt), 0) AS radio_pct
           FROM ran_performance WHERE technology IS NOT NULL GROUP BY 1, 2),
l AS (SELECT DISTINCT upper(trim(technology)) AS technology, trim(transport_device_id) AS d, trim(transport_interface_id) AS i FROM cell_site),
b AS (SELECT date_trunc('hour', t.timestamp) AS hour, l.technology,
             100 - avg(CASE WHEN isnan(packet_loss_percent) THEN NULL ELSE packet_loss_percent END) AS backhaul_pct
      FROM transport_perf t JOIN l ON trim(t.device_id) = l.d AND trim(t.interface_id) = l.i GROUP BY 1, 2),
c AS (SELECT date_trunc('hour', timestamp) AS hour, upper(trim(technology)) AS technology,
             100.0::DOUBLE * sum(registration_successes) / nullif(sum(registration_attempts), 0) AS registration_pct,
             100.0::DOUBLE * sum(session_establish_successes) / nullif(sum(session_establish_attempts), 0) AS session_pct
      FROM core_performance GROUP BY 1, 2),
j AS (SELECT * FROM r LEFT JOIN b USING (hour, technology) LEFT JOIN c USING (hour, technology))
SELECT hour, technology, radio_pct, backhaul_pct, registration_pct, session_pct,
       100 * (radio_pct / 100) * (backhaul_pct / 100) * (registration_pct / 100) * (session_pct / 100) AS end_to_end_pct,
       CASE least(radio_pct, backhaul_pct, registration_pct, session_pct)
            WHEN radio_pct THEN 'radio' WHEN backhaul_pct THEN 'backhaul'
            WHEN registration_pct THEN 'registration' WHEN session_pct THEN 'session' END AS weakest_part
FROM j
