SELECT street_name, count FROM street_hotspots WHERE count > 100 ORDER BY count DESC, street_name ASC NULLS FIRST
