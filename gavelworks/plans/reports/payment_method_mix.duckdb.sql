WITH latest AS (
    SELECT auction_id, current_payment_dt_est AS paid_at,
           lower(trim(current_payment_method, ' ')) AS method, true AS paid
    FROM auction_payments WHERE current_payment_status = 'paid'
    QUALIFY row_number() OVER (
        PARTITION BY auction_id ORDER BY paid_at DESC NULLS LAST, method DESC NULLS LAST) = 1
)
SELECT sale_month, count(*) AS sales, sales - count(paid) AS unpaid,
       count(*) FILTER (method = 'floor_plan') AS floor_plan,
       count(*) FILTER (method = 'ach') AS ach, count(*) FILTER (method = 'check') AS by_check,
       count(*) FILTER (method = 'wire') AS wire,
       count(paid) - floor_plan - ach - by_check - wire AS other_method,
       avg(paid_at::DATE - sale_date) AS mean_days_to_pay
FROM ({{dated_sales}}) LEFT JOIN latest USING (auction_id) GROUP BY sale_month
