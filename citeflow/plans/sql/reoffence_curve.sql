WITH ordered AS (
  SELECT plate_id, CAST(violation_iso_timestamp[:10] AS DATE) AS d,
         row_number() OVER (PARTITION BY plate_id ORDER BY violation_iso_timestamp) AS n
  FROM offender_tickets WHERE violation_iso_timestamp[:10] BETWEEN '2013-07-01' AND '2014-06-30'
), waits AS (
  SELECT plate_id, max(d) FILTER (n = 2) - max(d) FILTER (n = 1) AS wait, DATE '2014-06-30' - max(d) FILTER (n = 1) AS watched
  FROM ordered GROUP BY plate_id
), days AS (
  SELECT CAST(day AS INTEGER) AS day, count(*) FILTER (coalesce(wait, watched) >= day) AS at_risk,
         count(*) FILTER (wait = day) AS ticketed_again
  FROM range(365) r(day) LEFT JOIN waits ON true GROUP BY day
)
SELECT *, product(CASE WHEN at_risk = 0 THEN 1 ELSE 1 - ticketed_again / at_risk END) OVER (ORDER BY day) AS share_free FROM days
