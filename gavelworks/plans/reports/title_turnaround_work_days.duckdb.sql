WITH days AS (
    SELECT cal_date, max(work_day_value) AS value
    FROM finance_calendar WHERE sheet = 'days' GROUP BY ALL
), receipts AS (
    SELECT auction_id, max(timezone('America/New_York', title_received_date)::DATE) AS receipt_date
    FROM vehicle_titles WHERE NOT deleted GROUP BY ALL
), timed AS (
    SELECT *, CASE WHEN receipt_date >= sale_date THEN (
               SELECT coalesce(sum(value), 0) FROM days
               WHERE cal_date > sale_date AND cal_date <= receipt_date) END AS turnaround
    FROM ({{dated_sales}}) LEFT JOIN receipts USING (auction_id)
)
SELECT sale_month, count(*) AS sales, count(*) - count(receipt_date) AS not_received,
       count(*) FILTER (receipt_date < sale_date) AS received_early, count(turnaround) AS measured,
       avg(turnaround) AS mean_days, quantile_cont(turnaround, 0.5) AS median_days,
       quantile_cont(turnaround, 0.9) AS p90_days
FROM timed GROUP BY ALL
