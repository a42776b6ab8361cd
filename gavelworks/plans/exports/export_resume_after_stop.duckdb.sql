SELECT processed_ms // 120000 * 120000 AS slice_start_ms, count(*) AS records,
       min(processed_ms) AS first_processed_ms, max(processed_ms) AS last_processed_ms,
       count(DISTINCT distinct_id) AS senders
FROM app_events GROUP BY ALL
