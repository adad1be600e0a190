SELECT issuing_agency, county_normalized, count,
       count / sum(count) OVER (PARTITION BY county_normalized) AS share_of_county,
       count / sum(count) OVER (PARTITION BY issuing_agency) AS share_of_agency
FROM (SELECT issuing_agency, {county} AS county_normalized, count(*) AS count FROM prepared_tickets
      WHERE issuing_agency IS NOT NULL AND issue_date IS NOT NULL GROUP BY 1, 2)
