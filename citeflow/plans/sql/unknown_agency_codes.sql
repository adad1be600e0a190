SELECT issuing_agency, count(*) AS tickets, count(DISTINCT source_file) AS files FROM tickets
WHERE issuing_agency IS NOT NULL AND issuing_agency NOT IN (SELECT issuing_agency FROM agency_codes)
GROUP BY issuing_agency
