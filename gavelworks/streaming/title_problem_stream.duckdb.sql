SELECT auction_id, dealer_id, count(*) AS problem_notes, count(DISTINCT title_id) AS problem_titles,
       min(note_id) AS first_note_id, arg_max(label, note_id) AS latest_label
FROM ({{problem_notes}})
JOIN vehicle_titles t ON t.id = title_id
JOIN auctions a ON a.id = auction_id
GROUP BY ALL
