WITH listings AS (
    SELECT *, upper(trim(vin, ' ')) AS vehicle,
           timezone('America/New_York', end_time)::DATE AS end_date,
           row_number() OVER (PARTITION BY vehicle ORDER BY end_time, id) AS attempt
    FROM auctions WHERE end_time IS NOT NULL AND trim(vehicle, '0') <> ''
)
SELECT vehicle, list(id ORDER BY attempt) AS auction_ids, count(*) AS listings,
       count(DISTINCT dealer_id) AS sellers, count(*) FILTER (sold) AS sales,
       count(*) FILTER (sold AND unwound) AS unwinds,
       (min(attempt) FILTER (sold))::INTEGER AS attempts_to_sell,
       (min(end_date) FILTER (sold) - min(end_date))::INTEGER AS days_to_sell
FROM listings GROUP BY vehicle
