WITH purchases AS (
    SELECT auction_id, b_dealer_id, unwound, current_payment_status = 'paid' IS TRUE AS paid,
           current_payment_dt_est::DATE - timezone('America/New_York', end_time)::DATE AS days
    FROM auction_payments JOIN auctions ON id = auction_id
    WHERE sold AND b_dealer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY auction_id, b_dealer_id ORDER BY paid DESC, days DESC NULLS LAST) = 1
), disputes AS (
    SELECT auction_id, count(*) AS cases, max(any_valid) AS valid, sum(adj_total_amount) AS amount
    FROM (SELECT DISTINCT * FROM auction_arbitrations) GROUP BY ALL
)
SELECT b_dealer_id AS dealer_id, count(*) AS purchases, count(*) FILTER (NOT paid) AS unpaid,
       avg(days) FILTER (paid) AS mean_days_to_pay, count(cases) AS arbitrated,
       count(*) FILTER (valid) AS upheld, count(*) FILTER (unwound) AS unwound,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS adjustment_total,
       (SELECT coalesce(sum(balance), 0)::DECIMAL(22, 2) FROM ({{current_versions}}) v
        WHERE entity = 'invoice' AND balance > 0 AND v.dealer_id = b_dealer_id)
           AS open_invoice_balance
FROM purchases LEFT JOIN disputes USING (auction_id) GROUP BY b_dealer_id
