WITH unpaid AS (
    SELECT entity, dealer_id, balance,
           (SELECT timezone('UTC', max(fetched_at))::DATE FROM ledger_records) - as_date AS overdue
    FROM ({{current_versions}}) LEFT JOIN ({{ledger_iso_times}}) ON raw_text = due_date
    WHERE balance > 0
)
SELECT entity, dealer_id, count(*) AS open_records, sum(balance)::DECIMAL(22, 2) AS open_balance,
       sum(if(overdue <= 0, balance, 0))::DECIMAL(22, 2) AS not_due,
       sum(if(overdue BETWEEN 1 AND 30, balance, 0))::DECIMAL(22, 2) AS days_1_30,
       sum(if(overdue BETWEEN 31 AND 90, balance, 0))::DECIMAL(22, 2) AS days_31_90,
       sum(if(overdue > 90, balance, 0))::DECIMAL(22, 2) AS days_over_90,
       sum(if(overdue IS NULL, balance, 0))::DECIMAL(22, 2) AS undated
FROM unpaid GROUP BY ALL
