SELECT auction_id, dealer_id, sold,
       count(*) FILTER (event_name = 'view_auction') AS views,
       count(*) FILTER (event_name = 'watch') AS watches,
       count(*) FILTER (event_name = 'place_bid') AS bids,
       count(DISTINCT nullif(distinct_id, '')) AS visitors,
       count(DISTINCT nullif(distinct_id, '')) FILTER (event_name = 'place_bid') AS bidders,
       max(CASE WHEN json_type(payload, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND event_name = 'place_bid' THEN (payload ->> 'amount')::DOUBLE END) AS top_bid
FROM (SELECT DISTINCT * EXCLUDE (processed_ms, delay_ms) FROM ({{timed_events}}))
JOIN auctions ON id = auction_id AND event_at <= end_time
GROUP BY ALL
