WITH hauls AS (
    SELECT DISTINCT * FROM auction_transports WHERE distance > 0
), line AS (
    SELECT regr_intercept(price_paid, distance) AS base_price,
           regr_slope(price_paid, distance) AS price_per_mile
    FROM hauls WHERE price_paid IS NOT NULL HAVING count(DISTINCT distance) > 1
)
SELECT auction_id, distance, price_paid, base_price, price_per_mile,
       base_price + price_per_mile * distance AS expected_price,
       price_paid > 1.5 * expected_price AS overpaid
FROM hauls LEFT JOIN line ON true
