WITH x AS (
  SELECT street_name AS street, {county} AS c FROM prepared_tickets
), usual AS (
  SELECT street, c FROM (
    SELECT street, c, count(*) AS n, sum(count(*)) OVER (PARTITION BY street) AS total
    FROM x WHERE c <> 'OTHER' AND street <> '' GROUP BY street, c) WHERE 2 * n > total
), placed AS (
  SELECT x.c AS was, CASE WHEN x.c = 'OTHER' THEN coalesce(usual.c, 'OTHER') ELSE x.c END AS becomes
  FROM x LEFT JOIN usual USING (street)
)
SELECT c AS county_normalized, count(*) FILTER (was = c) AS reported, count(*) FILTER (becomes = c AND was <> c) AS moved_in,
       count(*) FILTER (becomes = c) AS count
FROM (SELECT DISTINCT c FROM x) JOIN placed ON c IN (was, becomes) GROUP BY c
