SELECT issuing_agency, county_normalized, grouping(issuing_agency) = 1 AS agency_total,
       grouping(county_normalized) = 1 AS county_total, count(*) AS count
FROM (SELECT issuing_agency, {county} AS county_normalized FROM prepared_tickets
      WHERE issuing_agency IS NOT NULL AND issue_date IS NOT NULL)
GROUP BY CUBE (issuing_agency, county_normalized)
