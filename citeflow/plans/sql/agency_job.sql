SELECT * FROM agency_daily_stats
