SELECT issuing_agency, hour_24, count(*) AS tickets,
       count(*) / sum(count(*)) OVER (PARTITION BY issuing_agency) AS share_of_agency
FROM (SELECT issuing_agency, CAST({strict_hour} AS INTEGER) AS hour_24 FROM prepared_tickets
      WHERE issuing_agency IS NOT NULL)
GROUP BY 1, 2
