SELECT plate_class, count(*) AS tickets, count(DISTINCT plate_id) AS plates FROM (
  SELECT plate_id, CASE WHEN plate_id IS NULL THEN 'missing' WHEN plate_id = 'BLANKPLATE' THEN 'placeholder'
    WHEN regexp_matches(plate_id, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') THEN 'padded'
    WHEN regexp_matches(plate_id, '\p{Ll}') THEN 'lower_case' ELSE 'regular' END AS plate_class
  FROM tickets) GROUP BY plate_class
