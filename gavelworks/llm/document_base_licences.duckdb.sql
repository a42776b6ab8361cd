WITH phrases(label, phrase) AS (
    VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
        ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])),
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM worded),
runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM placed),
places AS (FROM runs JOIN phrases ON word = phrase[1] AND run[:len(phrase)] = phrase)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word,
    max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id) GROUP BY ALL
