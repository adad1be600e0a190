SELECT 'offenders_total_new' AS dataset, count(*) AS rows_written FROM offender_tickets
UNION ALL SELECT 'offenders_repeated_new', count(*) FROM repeat_offenders
UNION ALL SELECT 'time_total', count(*) FROM ticket_timeline
UNION ALL SELECT 'hotspots_street', count(*) FROM street_hotspots
UNION ALL SELECT 'hotspots_county', count(*) FROM county_hotspots
UNION ALL SELECT 'hotspots_monthly', count(*) FROM monthly_hotspots
UNION ALL SELECT 'hotspots_hourly', count(*) FROM hourly_hotspots
UNION ALL SELECT 'agency_daily_stats', count(*) FROM agency_daily_stats
UNION ALL SELECT 'violations_agency_county', count(*) FROM agency_county_counts
