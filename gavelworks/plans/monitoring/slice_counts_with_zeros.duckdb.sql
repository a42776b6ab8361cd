WITH sliced AS (
    SELECT feed, time_ms // 120000 * 120000 AS slice_start_ms, time_ms FROM ({{feed_records}})
), slices AS (
    SELECT feed,
           unnest(generate_series(min(slice_start_ms), max(slice_start_ms), 120000))
               AS slice_start_ms
    FROM sliced GROUP BY feed
)
SELECT feed, slice_start_ms, count(time_ms) AS records
FROM slices LEFT JOIN sliced USING (feed, slice_start_ms) GROUP BY ALL
