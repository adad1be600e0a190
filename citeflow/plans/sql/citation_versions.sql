WITH a AS (
  SELECT DISTINCT amendment_id, summons_number, amended_at, upper(trim(action)) AS action,
         plate_id, street_name, violation_code, issuing_agency
  FROM ticket_amendments WHERE upper(trim(action)) IN ('CORRECT', 'VOID', 'REINSTATE')
), known AS (
  SELECT summons_number, amended_at,
    last_value(CASE WHEN action = 'CORRECT' THEN plate_id END IGNORE NULLS) OVER w AS p,
    last_value(CASE WHEN action = 'CORRECT' THEN street_name END IGNORE NULLS) OVER w AS s,
    last_value(CASE WHEN action = 'CORRECT' THEN violation_code END IGNORE NULLS) OVER w AS c,
    last_value(CASE WHEN action = 'CORRECT' THEN issuing_agency END IGNORE NULLS) OVER w AS g,
    last_value(CASE WHEN action <> 'CORRECT' THEN action = 'VOID' END IGNORE NULLS) OVER w AS v,
    row_number() OVER (PARTITION BY summons_number, amended_at ORDER BY amendment_id DESC) AS nth
  FROM a WINDOW w AS (PARTITION BY summons_number ORDER BY amended_at, amendment_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), states AS (
  SELECT summons_number, NULL AS since, plate_id, street_name, violation_code, issuing_agency, false AS is_voided
  FROM distinct_citations
  UNION ALL
  SELECT t.summons_number, amended_at, coalesce(p, plate_id), coalesce(s, street_name), coalesce(c, violation_code),
         coalesce(g, issuing_agency), coalesce(v, false)
  FROM known k JOIN distinct_citations t USING (summons_number) WHERE nth = 1
), changes AS (
  SELECT * FROM states
  QUALIFY since IS NULL OR (plate_id, street_name, violation_code, issuing_agency, is_voided) IS DISTINCT FROM
    lag((plate_id, street_name, violation_code, issuing_agency, is_voided))
    OVER (PARTITION BY summons_number ORDER BY since NULLS FIRST)
)
SELECT summons_number, CAST(row_number() OVER v AS INTEGER) AS version, plate_id, street_name, violation_code, issuing_agency,
       is_voided, since AS valid_from, lead(since) OVER v AS valid_to
FROM changes WINDOW v AS (PARTITION BY summons_number ORDER BY since NULLS FIRST)
