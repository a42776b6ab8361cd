WITH timely AS (FROM ({{timed_events}}) WHERE distinct_id <> '' AND abs(delay_ms) <= 432000000)
SELECT DISTINCT distinct_id, auction_id, v.event_at AS viewed_at, b.event_at AS bid_at,
       epoch_ms(b.event_at) - epoch_ms(v.event_at) AS lag_ms
FROM timely v JOIN timely b USING (distinct_id, auction_id)
WHERE v.event_name = 'view_auction' AND b.event_name = 'place_bid' AND lag_ms BETWEEN 0 AND 1800000
