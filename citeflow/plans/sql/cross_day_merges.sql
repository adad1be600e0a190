SELECT plate_id, street_name, violation_code, raw_rows, distinct_dates FROM dedup_collision_report
WHERE violation_iso_timestamp IS NULL AND hidden_time IS NULL AND distinct_dates >= 2
