WITH records AS ({{current_versions}}), invoices AS (FROM records WHERE entity = 'invoice'),
sales AS (
    SELECT id AS auction_id, dealer_id, unwound,
           (SELECT count(*) FROM invoices i WHERE i.auction_id = id) AS invoices,
           (SELECT coalesce(sum(total_amt), 0) FROM invoices i
            WHERE i.auction_id = id)::DECIMAL(22, 2) AS invoiced,
           (SELECT coalesce(sum(balance), 0) FROM invoices i
            WHERE i.auction_id = id)::DECIMAL(22, 2) AS uncollected,
           (SELECT coalesce(sum(total_amt), 0) FROM records b
            WHERE b.auction_id = id AND entity = 'bill')::DECIMAL(22, 2) AS billed,
           (SELECT coalesce(sum(adj_total_amount), 0) FROM (SELECT DISTINCT * FROM auction_arbitrations) a
            WHERE a.auction_id = id)::DECIMAL(22, 2) AS adjustments
    FROM auctions WHERE sold
)
SELECT *, (invoiced - billed - adjustments)::DECIMAL(22, 2) AS margin FROM sales
