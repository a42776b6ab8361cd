SELECT auction_id, count(*) OVER whole AS statuses,
       first_value(status_name) OVER (whole ORDER BY id) AS first_status,
       id AS current_id, status_name AS current_status, notes AS current_notes,
       timezone('America/New_York', status_time) AS current_dt_est,
       (max(status_time) OVER whole > status_time) IS TRUE AS backdated
FROM auction_status
WHERE auction_id IS NOT NULL
WINDOW whole AS (PARTITION BY auction_id)
QUALIFY id = max(id) OVER whole
