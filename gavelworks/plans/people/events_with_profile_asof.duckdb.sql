WITH profiles AS (
    SELECT distinct_id, time_ms, try_cast(max(properties) AS JSON) AS document
    FROM people_profiles WHERE time_ms IS NOT NULL GROUP BY ALL
)
SELECT insert_id, e.distinct_id, event_name, processed_ms, time_ms AS profile_time_ms,
       CASE WHEN json_type(document, 'plan') = 'VARCHAR' THEN document ->> 'plan' END AS plan,
       CASE WHEN json_type(document, 'region') = 'VARCHAR' THEN document ->> 'region' END AS region
FROM app_events e
ASOF LEFT JOIN profiles p ON p.distinct_id = e.distinct_id AND processed_ms >= time_ms
