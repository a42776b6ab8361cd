WITH live AS (
    FROM vehicle_titles WHERE NOT deleted AND auction_id IN (SELECT id FROM auctions)
), dates AS (
    SELECT auction_id,
           max(timezone('America/New_York', seller_payment_date)) AS max_seller_payment_dt_est,
           max(timezone('America/New_York', title_sent_date)) AS max_title_sent_dt_est,
           max(timezone('America/New_York', title_received_date)) AS max_title_recd_dt_est
    FROM live GROUP BY ALL
), standing AS (
    FROM live WHERE NOT unwound QUALIFY id = max(id) OVER (PARTITION BY auction_id)
), troubled AS (
    SELECT auction_id FROM vehicle_titles
    -- The states that mean a title problem.
    WHERE title_state IN ('problem', 'bp', 'rts', 'unwound', 'hr48', 'at_house_unwound')
       OR id IN (SELECT title_id FROM ({{problem_notes}}))
), answered AS (
    FROM condition_answers WHERE question_id = 78
)
SELECT dates.*, title_state, seller_payment_date,
       (yes_no IS TRUE)::INTEGER AS title_attached,
       (dates.auction_id IN (FROM troubled) IS TRUE)::INTEGER AS title_problem_ever
FROM dates LEFT JOIN standing USING (auction_id) LEFT JOIN answered USING (auction_id)
