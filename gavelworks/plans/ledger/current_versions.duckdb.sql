SELECT *, min(fetched_at) OVER record AS first_fetched_at
FROM ledger_records
WINDOW record AS (PARTITION BY entity, record_id)
QUALIFY row_number() OVER (record ORDER BY sync_token DESC, fetched_at DESC) = 1
