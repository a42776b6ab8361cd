WITH ledger AS (
    SELECT auction_id, entity, sum(line.amount)::DECIMAL(22, 2) AS ledger_amount
    FROM (SELECT auction_id, entity, unnest(line_items) AS line FROM ({{current_versions}}))
    WHERE line.detail.item = 'transport' AND entity IN ('invoice', 'bill') GROUP BY ALL
), hauls AS (
    SELECT DISTINCT * FROM auction_transports
), operations AS (
    SELECT auction_id, entity, sum(price)::DECIMAL(22, 2) AS operations_amount
    FROM (SELECT auction_id, 'invoice' AS entity, price_charged_to_customer AS price FROM hauls
          UNION ALL SELECT auction_id, 'bill', price_paid FROM hauls)
    GROUP BY ALL
)
SELECT auction_id, entity, ledger_amount, operations_amount,
       (coalesce(ledger_amount, 0) - coalesce(operations_amount, 0))::DECIMAL(22, 2) AS difference,
       CASE WHEN ledger_amount IS NULL THEN 'not_in_ledger'
            WHEN operations_amount IS NULL THEN 'not_in_operations'
            WHEN ledger_amount = operations_amount THEN 'match' ELSE 'mismatch' END AS verdict
FROM ledger FULL JOIN operations USING (auction_id, entity)
WHERE auction_id IS NOT NULL AND coalesce(ledger_amount, operations_amount) IS NOT NULL
