SELECT CASE WHEN grouping(county_normalized, year, month) = 0 THEN 'county_month'
            WHEN grouping(county_normalized, year, month) = 3 THEN 'county' ELSE 'all' END AS level,
       county_normalized, year, month, count(*) AS count
FROM (SELECT {county} AS county_normalized, CAST(year(issue_date) AS INTEGER) AS year,
             CAST(month(issue_date) AS INTEGER) AS month FROM prepared_tickets)
GROUP BY GROUPING SETS ((county_normalized, year, month), (county_normalized), ())
