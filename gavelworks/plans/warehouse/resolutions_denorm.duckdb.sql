SELECT auction_id, timezone('America/New_York', unwound_at) AS unwound_dt_est, unwound_notes,
       (SELECT min(timezone('America/New_York', house.end_time)) FROM auctions house
        WHERE house.dealer_id = 4308 AND house.vin = u.vin) AS relist_dt_est
FROM ({{first_unwinds}}) u
