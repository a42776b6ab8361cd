SELECT epoch_ms(processed_ms)::DATE AS export_date,
       processed_ms // 120000 * 120000 AS slice_start_ms,
       insert_id, distinct_id, event_name, event_at,
       timezone('UTC', epoch_ms(processed_ms)) AS processed_at, auction_id, properties
FROM ({{timed_events}})
