WITH hauls AS (
    SELECT DISTINCT *, price_charged_to_customer - price_paid AS earned,
           (epoch_us(delivered_dt_est) - epoch_us(requested_dt_est)) / 3.6e9 AS hours
    FROM auction_transports WHERE delivered_dt_est IS NOT NULL
)
SELECT date_trunc('month', delivered_dt_est)::DATE AS delivery_month,
       CASE WHEN distance IS NULL OR distance <= 0 THEN 'unknown' WHEN distance < 100 THEN 'short'
            WHEN distance < 500 THEN 'medium' ELSE 'long' END AS band,
       count(*) AS hauls, count(earned) AS priced,
       sum(if(earned IS NULL, 0, price_charged_to_customer))::DECIMAL(22, 2) AS charged,
       sum(if(earned IS NULL, 0, price_paid))::DECIMAL(22, 2) AS paid,
       coalesce(sum(earned), 0)::DECIMAL(22, 2) AS margin,
       count(*) FILTER (earned < 0) AS loss_hauls, median(hours) FILTER (hours >= 0) AS median_hours
FROM hauls GROUP BY ALL
