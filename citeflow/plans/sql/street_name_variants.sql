SELECT canonical, count(*) AS variants, sum(n) AS tickets, list_sort(list(street_name)) AS spellings FROM (
  SELECT street_name, n,
         upper(trim(regexp_replace(street_name, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS canonical
  FROM (SELECT street_name, count(*) AS n FROM tickets WHERE street_name IS NOT NULL GROUP BY street_name))
WHERE canonical <> ''
GROUP BY canonical HAVING count(*) >= 2
