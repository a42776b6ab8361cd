SELECT *, next_record_ms // 120000 - last_record_ms // 120000 - 1 AS empty_slices
FROM (SELECT feed, time_ms AS last_record_ms,
             lead(time_ms) OVER (PARTITION BY feed ORDER BY time_ms) AS next_record_ms
      FROM ({{feed_records}}))
WHERE next_record_ms - last_record_ms > 300000
