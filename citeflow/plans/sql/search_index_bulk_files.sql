SELECT 'offenders_total_new' AS index_name, field, (SELECT count(*) FROM offender_tickets) AS documents, filled
FROM (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS '\1' FROM offender_tickets) ON COLUMNS(*) INTO NAME field VALUE filled)
UNION ALL
SELECT 'offenders_repeated_new' AS index_name, field, (SELECT count(*) FROM repeat_offenders) AS documents, filled
FROM (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS '\1' FROM repeat_offenders) ON COLUMNS(*) INTO NAME field VALUE filled)
UNION ALL
SELECT 'time_total' AS index_name, field, (SELECT count(*) FROM ticket_timeline) AS documents, filled
FROM (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS '\1' FROM ticket_timeline) ON COLUMNS(*) INTO NAME field VALUE filled)
UNION ALL
SELECT 'hotspots_street' AS index_name, field, (SELECT count(*) FROM street_hotspots) AS documents, filled
FROM (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS '\1' FROM street_hotspots) ON COLUMNS(*) INTO NAME field VALUE filled)
UNION ALL
SELECT 'hotspots_county' AS index_name, field, (SELECT count(*) FROM county_hotspots) AS documents, filled
FROM (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS '\1' FROM county_hotspots) ON COLUMNS(*) INTO NAME field VALUE filled)
UNION ALL
SELECT 'hotspots_monthly' AS index_name, field, (SELECT count(*) FROM monthly_hotspots) AS documents, filled
FROM (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS '\1' FROM monthly_hotspots) ON COLUMNS(*) INTO NAME field VALUE filled)
UNION ALL
SELECT 'hotspots_hourly' AS index_name, field, (SELECT count(*) FROM hourly_hotspots) AS documents, filled
FROM (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS '\1' FROM hourly_hotspots) ON COLUMNS(*) INTO NAME field VALUE filled)
UNION ALL
SELECT 'agency_daily_stats' AS index_name, field, (SELECT count(*) FROM agency_daily_stats) AS documents, filled
FROM (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS '\1' FROM agency_daily_stats) ON COLUMNS(*) INTO NAME field VALUE filled)
UNION ALL
SELECT 'violations_agency_county' AS index_name, field, (SELECT count(*) FROM agency_county_counts) AS documents, filled
FROM (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS '\1' FROM agency_county_counts) ON COLUMNS(*) INTO NAME field VALUE filled)
