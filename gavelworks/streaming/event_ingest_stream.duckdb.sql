SELECT epoch_ms(processed_ms)::DATE AS export_date,
       processed_ms // 120000 * 120000 AS slice_start_ms, *
FROM app_events
