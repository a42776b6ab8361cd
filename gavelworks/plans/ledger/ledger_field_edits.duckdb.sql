WITH versions AS (
    SELECT DISTINCT ON (entity, record_id, sync_token) *
    FROM ledger_records ORDER BY fetched_at DESC
), fields AS (
    SELECT entity, record_id, sync_token,
           unnest(['dealer_id', 'auction_id', 'due_date', 'total_amt', 'balance']) AS field,
           unnest([dealer_id::VARCHAR, auction_id::VARCHAR, due_date, total_amt::VARCHAR,
                   balance::VARCHAR]) AS new_value
    FROM versions
)
SELECT *, lag(new_value) OVER edits AS old_value
FROM fields
WINDOW edits AS (PARTITION BY entity, record_id, field ORDER BY sync_token)
QUALIFY row_number() OVER edits > 1 AND old_value IS DISTINCT FROM new_value
