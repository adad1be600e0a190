SELECT issuing_agency, issue_date, count, m AS mean_per_day, s AS stddev_per_day, (count - m) / s AS z_score
FROM (SELECT *, avg(count) OVER (PARTITION BY issuing_agency) AS m,
             stddev_samp(count) OVER (PARTITION BY issuing_agency) AS s FROM agency_daily_counts)
WHERE s IS NOT NULL AND s > 0 AND count > m + 3 * s
