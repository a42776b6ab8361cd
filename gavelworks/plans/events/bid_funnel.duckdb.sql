WITH journeys AS (
    SELECT min(event_time_ms) FILTER (event_name = 'view_auction') AS viewed_ms,
           list(event_time_ms) FILTER (event_name = 'place_bid') AS bids,
           list(event_time_ms) FILTER (event_name = 'checkout') AS checkouts
    FROM app_events WHERE distinct_id <> '' AND auction_id IS NOT NULL
    GROUP BY distinct_id, auction_id
), bid AS (
    SELECT *, list_min([t FOR t IN bids IF t BETWEEN viewed_ms AND viewed_ms + 86400000]) AS bid_ms
    FROM journeys WHERE viewed_ms IS NOT NULL
)
SELECT epoch_ms(viewed_ms)::DATE AS view_date, count(*) AS viewed, count(bid_ms) AS bid,
       count(list_min([t FOR t IN checkouts IF t BETWEEN bid_ms AND viewed_ms + 86400000]))
           AS checked_out,
       count(bid_ms) / count(*) AS bid_rate, avg(bid_ms - viewed_ms) / 1000 AS mean_seconds_to_bid
FROM bid GROUP BY ALL
