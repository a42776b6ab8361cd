SELECT processed_ms FROM ({{timed_events}})
WHERE event_name = 'http_error' AND json_type(payload, 'status') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND try_cast(payload ->> 'status' AS DOUBLE) = 500
