SELECT * EXCLUDE (time_ms, last_seen_ms) FROM ({{people_lines}})
