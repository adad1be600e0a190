WITH x AS (SELECT {county} AS county_normalized, plate_id FROM prepared_tickets),
rp AS (SELECT DISTINCT plate_id FROM repeat_offenders)
SELECT county_normalized, count(*) FILTER (WHERE plate_id IN (SELECT plate_id FROM rp)) AS repeat_tickets,
       count(DISTINCT plate_id) FILTER (WHERE plate_id IN (SELECT plate_id FROM rp)) AS repeat_plates,
       count(*) FILTER (WHERE plate_id IN (SELECT plate_id FROM rp)) / count(*) AS share_of_county
FROM x GROUP BY 1 HAVING count(*) FILTER (WHERE plate_id IN (SELECT plate_id FROM rp)) > 0
