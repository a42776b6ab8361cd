WITH disputed AS (
    SELECT *, coalesce(strftime(timezone('America/New_York', end_time), '%Y-%m'), 'unknown') AS ym,
           CASE green_light WHEN true THEN 'green' WHEN false THEN 'other' ELSE 'unknown' END
               AS lamp
    FROM auctions LEFT JOIN (SELECT DISTINCT * FROM auction_arbitrations) ON id = auction_id
    WHERE sold
)
SELECT coalesce(ym, 'all') AS sale_month, coalesce(lamp, 'all') AS light,
       count(DISTINCT id) AS sales, count(DISTINCT auction_id) AS arbitrated,
       count(DISTINCT id) FILTER (any_valid) AS upheld,
       count(DISTINCT id) FILTER (is_open) AS still_open, arbitrated / sales AS arbitration_rate,
       coalesce(sum(adj_total_amount), 0)::DECIMAL(22, 2) AS total_amount,
       coalesce(sum(avoidable_adj_amount), 0)::DECIMAL(22, 2) AS avoidable_amount,
       coalesce(sum(goodwill_amount), 0)::DECIMAL(22, 2) AS goodwill_amount
FROM disputed GROUP BY CUBE (ym, lamp) HAVING sales > 0
