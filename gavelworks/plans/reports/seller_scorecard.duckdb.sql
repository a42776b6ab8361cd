SELECT dealer_id,
       first(seller_dealership_name ORDER BY seller_dealership_name IS NULL, id DESC)
           AS dealership_name,
       count(*) AS listed, count(*) FILTER (sold) AS sold_units,
       sold_units / listed AS sell_through,
       count(*) FILTER (sold AND unwound) AS unwound_units,
       count(*) FILTER (sold AND title_problem_ever = 1) AS title_problem_units,
       (SELECT count(DISTINCT b_dealer_id)
        FROM auction_payments p JOIN auctions s ON s.id = p.auction_id
        WHERE s.sold AND s.dealer_id = a.dealer_id) AS buyers,
       (SELECT coalesce(sum(adj_total_amount), 0)::DECIMAL(22, 2)
        FROM (SELECT DISTINCT * FROM auction_arbitrations) r JOIN auctions s ON s.id = r.auction_id
        WHERE s.sold AND s.dealer_id = a.dealer_id) AS adjustment_total,
       rank() OVER (ORDER BY count(*) FILTER (sold) DESC) AS sales_rank
FROM auctions a
LEFT JOIN (SELECT DISTINCT auction_id, title_problem_ever FROM ({{titles_denorm}}))
       ON id = auction_id
WHERE dealer_id IS NOT NULL GROUP BY dealer_id
