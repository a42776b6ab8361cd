WITH names AS (
    SELECT unnest(['title_notes', 'auction_status', 'vehicle_titles', 'condition_answers',
                   'auction_payments', 'auction_arbitrations', 'auction_transports']) AS child_table
), refs (child_table, ref) AS (
    SELECT 'title_notes', title_id FROM title_notes
    UNION ALL SELECT 'auction_status', auction_id FROM auction_status
    UNION ALL SELECT 'vehicle_titles', auction_id FROM vehicle_titles
    UNION ALL SELECT 'condition_answers', auction_id FROM condition_answers
    UNION ALL SELECT 'auction_payments', auction_id FROM auction_payments
    UNION ALL SELECT 'auction_arbitrations', auction_id FROM auction_arbitrations
    UNION ALL SELECT 'auction_transports', auction_id FROM auction_transports
), parents AS (
    SELECT child_table, id AS ref, id FROM names, auctions WHERE child_table <> 'title_notes'
    UNION ALL SELECT 'title_notes', id, id FROM vehicle_titles
), matched AS (
    FROM (SELECT *, count(*) AS n FROM refs GROUP BY ALL) FULL JOIN parents USING (child_table, ref)
)
SELECT child_table, coalesce(sum(n), 0)::BIGINT AS child_rows,
       coalesce(sum(n) FILTER (ref IS NULL), 0)::BIGINT AS null_keys,
       coalesce(sum(n) FILTER (ref IS NOT NULL AND id IS NULL), 0)::BIGINT AS orphan_rows,
       count(ref) FILTER (id IS NULL) AS orphan_keys,
       count(id) FILTER (n IS NULL) AS childless_parents,
       coalesce(max(n) FILTER (id IS NOT NULL), 0) AS max_children
FROM names LEFT JOIN matched USING (child_table) GROUP BY ALL
