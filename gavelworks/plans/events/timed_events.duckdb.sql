-- The events with their instant, their delay and, if it is a valid JSON object, their payload.
WITH wall_clocks AS (SELECT event_time_ms AS wall_ms FROM app_events)
SELECT app_events.*, instant AS event_at, processed_ms - epoch_ms(instant) AS delay_ms,
       CASE WHEN json_valid(properties) AND regexp_matches(properties, '^\s*\{')
            THEN properties::JSON END AS payload
FROM app_events LEFT JOIN ({{wall_clock_instants}}) ON wall_ms = event_time_ms
