SELECT time_ms // 120000 * 120000 AS slice_start_ms, distinct_id,
       strftime(epoch_ms(last_seen_ms), '%Y-%m-%dT%H:%M:%S.%g America/New_York') AS last_seen,
       CASE WHEN json_valid(p.properties) THEN json(p.properties)::VARCHAR END AS properties,
       strftime(epoch_ms(time_ms), '%Y-%m-%dT%H:%M:%S.%g America/New_York') AS time,
       labels, time_ms, last_seen_ms
FROM people_profiles p
WHERE time_ms IS NOT NULL
