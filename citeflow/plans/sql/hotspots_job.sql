SELECT 'hotspots_street' AS dataset, count(*) AS rows_written, sum(count) AS total_count FROM street_hotspots
UNION ALL
SELECT 'hotspots_county', count(*), sum(count) FROM county_hotspots
UNION ALL
SELECT 'hotspots_monthly', count(*), sum(count) FROM monthly_hotspots
UNION ALL
SELECT 'hotspots_hourly', count(*), sum(count) FROM hourly_hotspots
