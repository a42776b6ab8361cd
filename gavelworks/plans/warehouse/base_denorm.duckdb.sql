WITH spine AS (
    SELECT id AS auction_id, dealer_id AS s_dealer_id,
           * EXCLUDE (id, dealer_id, start_time, end_time),
           timezone('America/New_York', start_time) AS auction_start_dt_est,
           timezone('America/New_York', end_time) AS auction_end_dt_est,
           year(auction_end_dt_est)::INTEGER AS auction_year,
           month(auction_end_dt_est)::INTEGER AS auction_month,
           weekofyear(auction_end_dt_est)::INTEGER AS auction_week
    FROM auctions
)
SELECT * EXCLUDE (cal_date, yr, mo)
FROM spine
LEFT JOIN ({{titles_denorm}}) USING (auction_id)
LEFT JOIN ({{resolutions_denorm}}) USING (auction_id)
LEFT JOIN auction_payments USING (auction_id)
LEFT JOIN auction_arbitrations USING (auction_id)
LEFT JOIN auction_transports USING (auction_id)
LEFT JOIN (SELECT cal_date, work_day_value, cumulative_work_days
           FROM finance_calendar WHERE sheet = 'days') ON cal_date = auction_end_dt_est::DATE
LEFT JOIN (SELECT yr, mo, budget_unit_sales FROM finance_calendar WHERE sheet = 'budget')
       ON yr = auction_year AND mo = auction_month
