WITH wall_clocks AS (
    SELECT time_ms AS wall_ms FROM people_profiles UNION SELECT last_seen_ms FROM people_profiles
), instants AS ({{wall_clock_instants}})
SELECT epoch_ms(slice_start_ms)::DATE AS export_date, slice_start_ms, distinct_id,
       seen.instant AS last_seen, properties, changed.instant AS time, labels
FROM ({{people_lines}})
LEFT JOIN instants seen ON seen.wall_ms = last_seen_ms
LEFT JOIN instants changed ON changed.wall_ms = time_ms
