WITH m AS (
  SELECT {county} AS county_normalized, CAST(year(issue_date) AS INTEGER) AS year,
         CAST(month(issue_date) AS INTEGER) AS month, count(*) AS count
  FROM prepared_tickets WHERE issue_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT c.county_normalized, c.year, c.month, c.count, p.count AS prev_count, c.count - p.count AS change,
       (c.count - p.count) / p.count AS pct_change
FROM m c LEFT JOIN m p ON p.county_normalized = c.county_normalized
  AND p.year * 12 + p.month = c.year * 12 + c.month - 1
