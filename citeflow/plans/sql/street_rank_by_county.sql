SELECT * FROM (
  SELECT county_normalized, street_name, count,
         CAST(rank() OVER (PARTITION BY county_normalized ORDER BY count DESC) AS INTEGER) AS rank
  FROM (SELECT {county} AS county_normalized, street_name, count(*) AS count FROM prepared_tickets
        WHERE street_name IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
