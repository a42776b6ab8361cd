WITH valid AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY feed) AS payloads FROM ({{feed_records}})
    WHERE json_valid(properties) AND regexp_matches(properties, '^\s*\{')
), found AS (
    SELECT feed, time_ms, payloads, unnest(json_keys(properties)) AS member,
           unnest(json_type(properties, '$.*')) AS kind
    FROM valid
)
SELECT feed, member,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, count(*) / max(payloads) AS share,
       epoch_ms(min(time_ms))::DATE AS first_date, epoch_ms(max(time_ms))::DATE AS last_date
FROM found GROUP BY ALL
