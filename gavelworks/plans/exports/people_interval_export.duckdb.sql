SELECT distinct_id, last_seen, properties, time, labels
FROM ({{people_lines}})
WHERE time_ms >= 1544400000000 AND time_ms < 1544400120000
