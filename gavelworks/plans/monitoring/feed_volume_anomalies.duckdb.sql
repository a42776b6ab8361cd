WITH hours AS (
    SELECT hour, count(processed_ms) AS records
    FROM (SELECT unnest(generate_series(min(processed_ms) // 3600000, max(processed_ms) // 3600000))
              AS hour FROM app_events)
    LEFT JOIN app_events ON hour = processed_ms // 3600000 GROUP BY hour
), history AS (
    SELECT later AS hour, records AS earlier, median(records) OVER (PARTITION BY later) AS usual
    FROM (SELECT records, hour + 24 * unnest(generate_series(1, 7)) AS later FROM hours)
), usual AS (
    SELECT hour, usual::BIGINT AS usual, median(abs(earlier - usual))::BIGINT AS spread
    FROM history GROUP BY hour, usual HAVING count(*) = 7
)
SELECT to_timestamp(hour * 3600) AS hour_start, records, usual, spread,
       CASE WHEN usual IS NULL THEN 'unknown'
            WHEN records > usual + 5 * greatest(spread, 1) THEN 'spike'
            WHEN records < usual - 5 * greatest(spread, 1) THEN 'drop' ELSE 'normal' END AS verdict
FROM hours LEFT JOIN usual USING (hour)
