SELECT s.auction_id, s.status_time AS unwound_at, s.notes AS unwound_notes, a.vin
FROM auction_status s JOIN auctions a ON a.id = s.auction_id
WHERE ends_with(s.status_name, 'unwound')
QUALIFY s.id = min(s.id) OVER (PARTITION BY s.auction_id)
