WITH has AS (
  SELECT DISTINCT plate_id, CAST(violation_code AS INTEGER) AS code FROM offender_tickets WHERE violation_code IS NOT NULL
), single AS (
  SELECT code, count(*) AS plates FROM has GROUP BY code
), together AS (
  SELECT a.code AS code_a, b.code AS code_b, count(*) AS plates_both
  FROM has a JOIN has b ON a.plate_id = b.plate_id AND a.code < b.code GROUP BY ALL
)
SELECT code_a, code_b, a.plates AS plates_a, b.plates AS plates_b, plates_both,
       plates_both * (SELECT count(DISTINCT plate_id) FROM has) / (a.plates * b.plates) AS lift
FROM together JOIN single a ON a.code = code_a JOIN single b ON b.code = code_b
