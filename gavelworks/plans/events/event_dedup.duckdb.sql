SELECT *, count(*) OVER event AS copies, max(processed_ms) OVER event AS last_processed_ms
FROM app_events
WINDOW event AS (
    PARTITION BY insert_id, distinct_id, event_name, event_time_ms,
                 CASE WHEN insert_id IS NULL THEN (processed_ms, auction_id, properties) END)
QUALIFY row_number() OVER (
    event ORDER BY processed_ms, properties NULLS FIRST, auction_id NULLS FIRST) = 1
