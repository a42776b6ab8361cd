WITH checked AS (
    SELECT insert_id, processed_ms, CASE
        WHEN coalesce(properties, '') = '' THEN 'empty'
        WHEN payload IS NULL THEN 'malformed'
        WHEN (payload ->> 'device') IS NULL THEN 'missing_required'
        WHEN json_type(payload, 'device') <> 'VARCHAR'
          OR json_type(payload, 'app_version') NOT IN ('NULL', 'VARCHAR')
          OR json_type(payload, 'amount') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
          OR json_type(payload, 'proxy') NOT IN ('NULL', 'BOOLEAN')
          OR json_type(payload, 'status') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
          OR try_cast(payload ->> 'status' AS HUGEINT) > 9223372036854775807 THEN 'wrong_type'
        ELSE 'loaded' END AS verdict,
        CASE WHEN verdict = 'loaded' THEN payload END AS record
    FROM ({{timed_events}})
)
SELECT insert_id, processed_ms, verdict,
       record ->> 'device' AS device, record ->> 'app_version' AS app_version,
       (record ->> 'amount')::DOUBLE AS amount, (record ->> 'proxy')::BOOLEAN AS proxy,
       (record ->> 'status')::BIGINT AS status
FROM checked
