SELECT date_class, count(*) AS tickets, min(d) AS min_date, max(d) AS max_date FROM (
  SELECT {parsed_date} AS d,
    CASE WHEN issue_date IS NULL THEN 'missing' WHEN {parsed_date} IS NULL THEN 'unparseable'
         WHEN {parsed_date} < DATE '2013-07-01' THEN 'before_year'
         WHEN {parsed_date} > DATE '2014-06-30' THEN 'after_year' ELSE 'in_year' END AS date_class
  FROM tickets) GROUP BY date_class
