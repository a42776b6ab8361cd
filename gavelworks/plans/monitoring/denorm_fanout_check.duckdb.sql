WITH keyed (relation, join_key, content) AS (
    SELECT 'title_answer', auction_id::VARCHAR, to_json([yes_no])
    FROM condition_answers WHERE question_id = 78
    UNION ALL SELECT 'payments', auction_id::VARCHAR, to_json(r) FROM auction_payments r
    UNION ALL SELECT 'arbitrations', auction_id::VARCHAR, to_json(r) FROM auction_arbitrations r
    UNION ALL SELECT 'transports', auction_id::VARCHAR, to_json(r) FROM auction_transports r
    UNION ALL SELECT sheet, cal_date::VARCHAR, to_json(r)
              FROM finance_calendar r WHERE sheet = 'days'
    UNION ALL SELECT sheet, printf('%04d-%02d', yr, mo), to_json(r)
              FROM finance_calendar r WHERE sheet = 'budget'
), auction_keys AS (
    SELECT unnest([id::VARCHAR, local_end::DATE::VARCHAR, strftime(local_end, '%Y-%m')]) AS key
    FROM (SELECT id, timezone('America/New_York', end_time) AS local_end FROM auctions)
)
SELECT relation, join_key, count(*) AS copies, count(DISTINCT content) AS variants,
       (SELECT count(*) FROM auction_keys WHERE key = join_key) AS auctions_hit
FROM keyed WHERE join_key IS NOT NULL GROUP BY relation, join_key HAVING copies > 1
