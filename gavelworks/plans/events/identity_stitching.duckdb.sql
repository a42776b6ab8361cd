WITH RECURSIVE declared AS (
    SELECT distinct_id AS a, payload ->> 'previous_id' AS b FROM ({{timed_events}})
    WHERE event_name = 'identify' AND json_type(payload, 'previous_id') = 'VARCHAR'
      AND a <> '' AND b <> ''
), links AS (
    SELECT a, b FROM declared UNION SELECT b, a FROM declared
), sent AS (
    SELECT distinct_id AS id, count(*) AS events FROM app_events WHERE id <> '' GROUP BY ALL
), reach AS (
    SELECT id AS distinct_id, id FROM (SELECT id FROM sent UNION SELECT a FROM links)
    UNION
    SELECT distinct_id, b FROM reach JOIN links ON a = id
)
SELECT distinct_id, min(id) AS person_id, count(*) AS ids_in_person,
       coalesce(sum(events), 0)::BIGINT AS person_events
FROM reach LEFT JOIN sent USING (id) GROUP BY ALL
