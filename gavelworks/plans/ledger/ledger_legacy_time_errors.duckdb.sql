SELECT entity, date_diff('minute', as_utc, as_legacy) AS error_minutes, count(*) AS records,
       count(*) FILTER (date_diff('day', as_utc, as_legacy) <> 0) AS wrong_day,
       count(*) FILTER (date_diff('month', as_utc, as_legacy) <> 0) AS wrong_month
FROM ledger_records JOIN ({{ledger_iso_times}}) ON raw_text = last_updated
WHERE readable GROUP BY ALL
