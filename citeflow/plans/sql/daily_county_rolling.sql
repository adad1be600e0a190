WITH x AS (SELECT {county} AS county_normalized, issue_date FROM prepared_tickets),
grid AS (
  SELECT c.county_normalized, CAST(d.day AS DATE) AS day
  FROM (SELECT DISTINCT county_normalized FROM x) c,
       generate_series(DATE '2013-07-01', DATE '2014-06-30', INTERVAL 1 DAY) AS d(day)
), daily AS (
  SELECT county_normalized, issue_date AS day, count(*) AS n FROM x
  WHERE issue_date BETWEEN DATE '2013-07-01' AND DATE '2014-06-30' GROUP BY 1, 2
)
SELECT g.county_normalized, g.day, coalesce(n, 0) AS tickets,
       avg(coalesce(n, 0)) OVER (PARTITION BY g.county_normalized ORDER BY g.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg
FROM grid g LEFT JOIN daily d USING (county_normalized, day)
