WITH texts AS (
    SELECT raw_text, count(*) AS occurrences,
           CASE WHEN regexp_full_match(raw_text, '\d{4}') THEN raw_text || '-01-01'
                WHEN regexp_full_match(raw_text, '\d{4}-\d\d') THEN raw_text || '-01'
                ELSE raw_text END AS full_text
    FROM (SELECT unnest([txn_date, due_date, last_updated]) AS raw_text FROM ledger_records)
    WHERE raw_text IS NOT NULL GROUP BY raw_text
), split AS (
    SELECT *, regexp_extract(
        full_text,
        '^(\d{4}-\d\d-\d\d|\d{8})(?:[T ](\d\d(?::\d\d){0,2}|\d{4}|\d{6})(?:[.,](\d+))?'
            || '(?:Z|([+-])((?:[01]\d|2[0-3])(?::?[0-5]\d)?))?)?$',
        ['day', 'clock', 'fraction', 'sign', 'shift']) AS part
    FROM texts
), read AS (
    SELECT *, replace(part.clock, ':', '') AS clock,
           CASE WHEN (part.fraction = '' OR length(clock) = 6) AND part.day NOT LIKE '0000%'
                THEN try_strptime(replace(part.day, '-', '') || ' ' || rpad(clock, 6, '0'),
                                  '%Y%m%d %H%M%S')
                     + to_microseconds(rpad(part.fraction, 6, '0')::BIGINT) END AS written,
           rpad(replace(part.shift, ':', ''), 4, '0')::INTEGER AS hhmm,
           to_minutes(if(part.sign = '-', -1, 1) * (hhmm // 100 * 60 + hhmm % 100)) AS east
    FROM split
)
SELECT raw_text, occurrences, written IS NOT NULL AS readable, written::DATE AS as_date,
       written - east AS as_utc, written + east AS as_legacy
FROM read
