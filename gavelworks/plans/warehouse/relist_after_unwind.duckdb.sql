SELECT u.auction_id, u.unwound_at, r.id AS relist_auction_id, r.end_time AS relist_at,
       r.sold AS relist_sold,
       (epoch_us(r.end_time) - epoch_us(u.unwound_at)) // 1000000 AS wait_seconds
FROM ({{first_unwinds}}) u
LEFT JOIN auctions r
       ON r.dealer_id = 4308 AND r.vin = u.vin AND r.end_time > u.unwound_at
      AND r.id <> u.auction_id
QUALIFY row_number() OVER (PARTITION BY u.auction_id ORDER BY r.end_time, r.id) = 1
