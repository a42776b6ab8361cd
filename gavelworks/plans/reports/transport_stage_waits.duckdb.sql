WITH hauls AS (
    SELECT DISTINCT *, [created_dt_est, requested_dt_est, posted_dt_est, assigned_dt_est,
                        picked_up_dt_est, delivered_dt_est] AS times
    FROM auction_transports WHERE created_dt_est IS NOT NULL
), steps AS (
    SELECT *, (epoch_us(times[step]) - epoch_us(times[step - 1])) / 3.6e9 AS hours
    FROM (SELECT *, unnest(generate_series(2, 6)) AS step FROM hauls)
    WHERE times[step - 1] IS NOT NULL
)
SELECT date_trunc('month', created_dt_est)::DATE AS created_month,
       ['created', 'requested', 'posted', 'assigned', 'picked_up', 'delivered'][step] AS stage,
       count(*) AS hauls, count(*) FILTER (list_count(times[step:]) = 0) AS waiting,
       hauls - waiting - count(hours) AS skipped, count(*) FILTER (hours < 0) AS backdated,
       median(hours) FILTER (hours >= 0) AS median_hours
FROM steps GROUP BY created_month, stage
