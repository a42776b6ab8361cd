SELECT feed, slice_start_ms, slice_start_ms + 120000 AS slice_end_ms,
       'data/' || strftime(epoch_ms(slice_start_ms), '%Y%m%d') || '-' || feed || '_interval-'
           || slice_start_ms AS object_key,
       records AS records_extracted, records AS records_loaded
FROM (SELECT feed, time_ms // 120000 * 120000 AS slice_start_ms, count(*) AS records
      FROM ({{feed_records}}) WHERE time_ms IS NOT NULL GROUP BY ALL)
