SELECT registration_state, count(*) AS tickets,
       count(DISTINCT plate_id) FILTER (WHERE plate_id <> 'BLANKPLATE') AS plates
FROM tickets GROUP BY registration_state
