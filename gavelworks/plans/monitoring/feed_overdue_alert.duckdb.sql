WITH checks AS (
    SELECT feed, epoch_ms(checked::TIMESTAMP) AS checked_ms
    FROM (VALUES ('events'), ('people')) feeds(feed),
         (VALUES ('2018-10-28 00:00:00'), ('2018-12-09 21:00:00'), ('2018-12-09 23:00:00'),
                 ('2018-12-10 00:00:00'), ('2018-12-17 01:00:00'), ('2018-12-23 00:00:00')) times(checked)
), seen AS (
    SELECT checks.feed, checked_ms, count(time_ms) AS records, max(time_ms) AS last_record_ms
    FROM checks LEFT JOIN ({{feed_records}}) r ON r.feed = checks.feed AND time_ms <= checked_ms
    GROUP BY ALL
)
SELECT *, checked_ms - last_record_ms AS silent_ms, coalesce(silent_ms > 300000, true) AS overdue,
       overdue AND checked_ms = min(checked_ms) OVER (PARTITION BY feed, last_record_ms, overdue) AS raised
FROM seen
