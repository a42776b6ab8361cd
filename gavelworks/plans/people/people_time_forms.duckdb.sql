WITH wall_clocks AS (
    SELECT wall_ms, count(*) AS occurrences
    FROM (SELECT unnest([time_ms, last_seen_ms]) AS wall_ms FROM people_profiles)
    WHERE wall_ms IS NOT NULL GROUP BY ALL
)
SELECT wall_ms AS epoch_ms, occurrences,
       strftime(epoch_ms(wall_ms), '%Y-%m-%dT%H:%M:%S.%gZ') AS utc_text,
       replace(utc_text, 'Z', ' America/New_York') AS zoned_text,
       instant AS loaded_at, ((epoch_ms(instant) - wall_ms) // 60000)::INTEGER AS shift_minutes,
       CASE WHEN timezone('America/New_York', instant) <> epoch_ms(wall_ms) THEN 'skipped'
            WHEN timezone('America/New_York', instant + INTERVAL 1 HOUR) = epoch_ms(wall_ms)
            THEN 'ambiguous' ELSE 'plain' END AS wall_clock
FROM wall_clocks JOIN ({{wall_clock_instants}}) USING (wall_ms)
