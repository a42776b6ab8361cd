WITH steps AS (
    SELECT lag(status_name) OVER entered AS from_status, status_name AS to_status,
           (epoch_us(status_time) - epoch_us(lag(status_time) OVER entered)) / 1e6 AS seconds
    FROM auction_status
    WHERE auction_id IS NOT NULL AND status_name IS NOT NULL
    WINDOW entered AS (PARTITION BY auction_id ORDER BY id)
)
SELECT from_status, to_status, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
       count(*) FILTER (seconds IS NULL) AS untimed,
       count(*) FILTER (seconds < 0) AS backdated,
       median(seconds) FILTER (seconds >= 0) AS median_seconds,
       max(seconds) FILTER (seconds >= 0) AS max_seconds
FROM steps WHERE from_status IS NOT NULL GROUP BY from_status, to_status
