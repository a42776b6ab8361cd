WITH lines AS (
    SELECT *, unnest(if(len(line_items) > 0, generate_series(1, len(line_items)), [0])) AS place,
           coalesce(list_sum([line.amount FOR line IN line_items]), 0)::DECIMAL(22, 2)
               AS lines_total
    FROM ({{current_versions}})
)
SELECT entity, record_id, place::INTEGER AS position,
       regexp_replace(line_items[place].detail.item, '[^\x00-\x7F]+|\r\n|\r|\n', ' ', 'g') AS item,
       regexp_replace(line_items[place].description, '[^\x00-\x7F]+|\r\n|\r|\n', ' ', 'g')
           AS description,
       line_items[place].amount AS amount, total_amt, lines_total,
       (total_amt = lines_total) IS TRUE AS balanced
FROM lines
