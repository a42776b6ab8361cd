SELECT 'events' AS feed, processed_ms AS time_ms, properties FROM app_events
UNION ALL
SELECT 'people', time_ms, properties FROM people_profiles
