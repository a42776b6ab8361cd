WITH classed AS (
    SELECT *, CASE WHEN delay_ms IS NULL THEN 0 WHEN delay_ms < 0 THEN 1
                   WHEN delay_ms <= 120000 THEN 2 WHEN delay_ms <= 3600000 THEN 3
                   WHEN delay_ms <= 86400000 THEN 4 WHEN delay_ms <= 432000000 THEN 5
                   ELSE 6 END AS class
    FROM ({{timed_events}})
)
SELECT epoch_ms(processed_ms)::DATE AS processed_date, count(*) AS records,
       count(*) FILTER (class = 0) AS untimed, count(*) FILTER (class = 1) AS early,
       count(*) FILTER (class = 2) AS within_slice, count(*) FILTER (class = 3) AS within_hour,
       count(*) FILTER (class = 4) AS within_day, count(*) FILTER (class = 5) AS within_five_days,
       count(*) FILTER (class = 6) AS too_late, max(delay_ms) AS max_delay_ms
FROM classed GROUP BY ALL
