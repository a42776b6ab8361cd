WITH paused AS (
    SELECT *, epoch_ms(event_at) - lag(epoch_ms(event_at)) OVER (
               PARTITION BY distinct_id ORDER BY event_at) AS pause_ms
    FROM ({{timed_events}}) WHERE distinct_id <> '' AND event_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause_ms IS NULL OR pause_ms >= 1800000) OVER (
               PARTITION BY distinct_id ORDER BY event_at) AS session_no
    FROM paused
)
SELECT distinct_id, session_no::INTEGER AS session_no,
       min(event_at) AS started_at, max(event_at) AS ended_at,
       count(DISTINCT (insert_id, event_name, event_time_ms)) AS events,
       count(DISTINCT (insert_id, event_time_ms)) FILTER (event_name = 'place_bid') AS bids,
       count(DISTINCT auction_id) AS auctions_seen
FROM numbered GROUP BY ALL
