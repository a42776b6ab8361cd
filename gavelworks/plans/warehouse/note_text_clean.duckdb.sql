SELECT source, id,
       regexp_replace(regexp_replace(note, '[^\x00-\x7F]+', ' ', 'g'), '\r\n|\r|\n', ' ', 'g')
           AS clean_text,
       len(regexp_extract_all(note, '[^\x00-\x7F]+'))::INTEGER AS non_ascii_runs,
       len(regexp_extract_all(note, '\r\n|\r|\n'))::INTEGER AS line_breaks
FROM (SELECT 'title_notes' AS source, id, note_text AS note FROM title_notes
      UNION ALL SELECT 'auction_status', id, notes FROM auction_status)
WHERE note IS NOT NULL
