SELECT entity, timezone('UTC', fetched_at)::DATE AS ingest_date, count(*) AS records,
       count(DISTINCT record_id) AS distinct_records, sum(total_amt)::DECIMAL(22, 2) AS total_amt
FROM ledger_records GROUP BY ALL
