SELECT id AS note_id, title_id, note_text[20:] AS label
FROM title_notes
WHERE starts_with(note_text, 'Status changed to:')
  -- The labels that report a title problem.
  AND label IN ('Returned to Seller', 'Problem', 'Buyer Problem', '48 Hour Notice',
                'Returned to Seller Unwound')
