SELECT distinct_id, time_ms, max(properties)::JSON AS document
FROM people_profiles
WHERE time_ms IS NOT NULL AND json_valid(properties) AND regexp_matches(properties, '^\s*\{')
GROUP BY ALL
