WITH accepted AS (
    SELECT *, epoch_ms(event_at) // 3600000 AS hour
    FROM ({{timed_events}}) WHERE abs(delay_ms) <= 432000000
)
SELECT to_timestamp(hour * 3600) AS hour_start, event_name, count(*) AS events,
       count(*) FILTER (processed_ms >= (hour + 1) * 3600000) AS late_events,
       max(processed_ms) AS settled_ms
FROM accepted GROUP BY hour, event_name
