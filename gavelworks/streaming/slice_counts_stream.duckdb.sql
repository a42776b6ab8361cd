SELECT processed_ms // 120000 * 120000 AS slice_start_ms, count(*) AS records,
       count(*) - count(event_time_ms) AS untimed,
       count(*) - count(nullif(distinct_id, '')) AS anonymous,
       min(event_time_ms) AS oldest_event_ms, max(event_time_ms) AS newest_event_ms
FROM app_events GROUP BY ALL
