WITH named AS (
    SELECT id, dealer_id,
           trim(regexp_replace(seller_dealership_name, '[ \t\r\n]+', ' ', 'g'), ' ') AS name
    FROM auctions WHERE dealer_id IS NOT NULL AND name <> ''
)
SELECT dealer_id, name AS dealership_name, count(*) OVER seller AS spellings,
       (sum(count(*)) OVER seller)::BIGINT AS named_listings, count(*) / named_listings AS agreement
FROM named GROUP BY dealer_id, name
WINDOW seller AS (PARTITION BY dealer_id)
QUALIFY row_number() OVER (seller ORDER BY count(*) DESC, max(id) DESC) = 1
