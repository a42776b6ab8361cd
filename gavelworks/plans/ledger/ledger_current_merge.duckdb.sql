SELECT entity, record_id, sync_token, fetched_at, first_fetched_at, dealer_id, auction_id,
       total_amt, balance
FROM ({{current_versions}})
