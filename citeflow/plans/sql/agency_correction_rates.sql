WITH x AS (
  SELECT o.issuing_agency AS agency, a.is_voided AS v, a.issuing_agency IS DISTINCT FROM o.issuing_agency AS moved,
         (a.plate_id, a.street_name, a.violation_code, a.issuing_agency) IS DISTINCT FROM
         (o.plate_id, o.street_name, o.violation_code, o.issuing_agency) AS differs
  FROM distinct_citations o JOIN apply_ticket_amendments a USING (summons_number)
), counts AS (
  SELECT agency, count(*) AS citations, count(*) FILTER (v) AS voided, count(*) FILTER (differs AND NOT v) AS changed,
         count(*) FILTER (moved AND NOT v) AS reassigned
  FROM x GROUP BY agency
)
SELECT agency AS issuing_agency, agency_name, citations, voided, changed, reassigned, voided / citations AS share_voided,
       changed / citations AS share_changed
FROM counts LEFT JOIN agency_codes ON agency = agency_codes.issuing_agency
