WITH found (queue, opens, closes) AS (
    SELECT 'title', timezone('America/New_York', title_received_date)::DATE,
           timezone('America/New_York', title_sent_date)::DATE
    FROM vehicle_titles WHERE NOT deleted
    UNION ALL SELECT 'arbitration', arb_open_dt_est::DATE, arb_close_dt_est::DATE
              FROM (SELECT DISTINCT * FROM auction_arbitrations)
    UNION ALL SELECT 'transport', created_dt_est::DATE, delivered_dt_est::DATE
              FROM (SELECT DISTINCT * FROM auction_transports)
), items AS (
    FROM found WHERE opens IS NOT NULL AND (closes IS NULL OR closes >= opens)
), dates AS (
    SELECT queue, unnest(generate_series(min(opens), max(coalesce(closes, opens)),
                                         INTERVAL 1 DAY))::DATE AS local_date
    FROM items GROUP BY queue
)
SELECT queue, local_date, count(*) FILTER (opens = local_date) AS opened,
       count(*) FILTER (closes = local_date) AS closed, count(*) FILTER (is_open) AS backlog,
       (local_date - min(opens) FILTER (is_open))::INTEGER AS oldest_open_days
FROM (SELECT *, opens <= local_date AND (closes IS NULL OR closes > local_date) AS is_open
      FROM dates JOIN items USING (queue))
GROUP BY queue, local_date
