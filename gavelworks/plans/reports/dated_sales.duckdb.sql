SELECT id AS auction_id, timezone('America/New_York', end_time)::DATE AS sale_date,
       date_trunc('month', sale_date)::DATE AS sale_month
FROM auctions WHERE sold AND end_time IS NOT NULL
