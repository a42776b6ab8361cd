WITH active AS (
    SELECT distinct_id, date_trunc('week', epoch_ms(event_time_ms))::DATE AS week
    FROM app_events
    WHERE event_time_ms IS NOT NULL AND distinct_id IN (SELECT distinct_id FROM people_profiles)
), people AS (
    SELECT distinct_id, min(week) AS cohort_week,
           count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active GROUP BY distinct_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset,
       count(DISTINCT distinct_id) AS active_people, cohort_size,
       active_people / cohort_size AS retention
FROM active JOIN people USING (distinct_id) GROUP BY cohort_week, week_offset, cohort_size
