WITH RECURSIVE successors AS (
    SELECT a.id, first(b.id ORDER BY b.end_time, b.id) AS next_id
    FROM auctions a
    JOIN auctions b ON b.dealer_id = 4308 AND b.vin = a.vin AND b.end_time > a.end_time
    WHERE a.unwound GROUP BY a.id
), walk AS (
    SELECT id AS auction_id, end_time AS started, id AS reached, 0 AS relists
    FROM auctions WHERE unwound
    UNION ALL
    SELECT auction_id, started, next_id, relists + 1 FROM walk JOIN successors ON id = reached
)
SELECT auction_id, id AS final_auction_id, relists,
       CASE WHEN unwound THEN 'awaiting_relist' WHEN sold THEN 'resold' ELSE 'unsold' END
           AS outcome,
       (epoch_us(end_time) - epoch_us(started)) // 1000000 AS elapsed_seconds
FROM walk JOIN auctions ON id = reached
WHERE reached NOT IN (SELECT id FROM successors)
