WITH a AS (
  SELECT DISTINCT amendment_id, summons_number, amended_at, upper(trim(action)) AS action,
         plate_id, street_name, violation_code, issuing_agency
  FROM ticket_amendments WHERE upper(trim(action)) IN ('CORRECT', 'VOID', 'REINSTATE')
), eff AS (
  SELECT summons_number,
    arg_max(plate_id, (amended_at, amendment_id)) FILTER (WHERE action = 'CORRECT' AND plate_id IS NOT NULL) AS p,
    arg_max(street_name, (amended_at, amendment_id)) FILTER (WHERE action = 'CORRECT' AND street_name IS NOT NULL) AS s,
    arg_max(violation_code, (amended_at, amendment_id)) FILTER (WHERE action = 'CORRECT' AND violation_code IS NOT NULL) AS c,
    arg_max(issuing_agency, (amended_at, amendment_id)) FILTER (WHERE action = 'CORRECT' AND issuing_agency IS NOT NULL) AS g,
    arg_max(action = 'VOID', (amended_at, amendment_id)) FILTER (WHERE action IN ('VOID', 'REINSTATE')) AS v,
    count(DISTINCT amendment_id) AS n, max(amended_at) AS last_at
  FROM a GROUP BY summons_number
)
SELECT t.summons_number, coalesce(e.p, t.plate_id) AS plate_id, coalesce(e.s, t.street_name) AS street_name,
       coalesce(e.c, t.violation_code) AS violation_code, coalesce(e.g, t.issuing_agency) AS issuing_agency,
       coalesce(e.v, false) AS is_voided, coalesce(e.n, 0) AS amendments_applied, e.last_at AS last_amended_at
FROM distinct_citations t LEFT JOIN eff e USING (summons_number)
