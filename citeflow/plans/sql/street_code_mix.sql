WITH per AS (SELECT street_name, violation_code, count(*) AS n FROM prepared_tickets
             WHERE street_name IS NOT NULL GROUP BY 1, 2),
best AS (SELECT street_name, arg_min(violation_code, (-n, violation_code)) AS top_code,
                max(n) AS top_n FROM per WHERE violation_code IS NOT NULL GROUP BY 1)
SELECT p.street_name, sum(p.n) AS tickets, count(p.violation_code) AS distinct_codes,
       any_value(b.top_code) AS top_code, coalesce(any_value(b.top_n), 0) AS top_code_tickets
FROM per p LEFT JOIN best b USING (street_name) GROUP BY p.street_name
