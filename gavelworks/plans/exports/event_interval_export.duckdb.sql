SELECT 1544400000000 AS interval_start_ms, 1544400120000 AS interval_end_ms, *
FROM app_events
WHERE processed_ms >= interval_start_ms AND processed_ms < interval_end_ms
