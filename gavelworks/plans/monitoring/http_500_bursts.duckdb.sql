WITH alarming AS (
    SELECT processed_ms, count(*) OVER (ORDER BY processed_ms RANGE 299999 PRECEDING) AS load
    FROM ({{server_failures}}) QUALIFY load >= 3
), paused AS (
    SELECT *, processed_ms - lag(processed_ms) OVER (ORDER BY processed_ms) AS pause FROM alarming
)
SELECT min(processed_ms) AS opened_ms, max(processed_ms) AS last_ms,
       count(*) AS alarming_failures, max(load) AS peak_load
FROM (SELECT *, count(*) FILTER (pause >= 300000) OVER (ORDER BY processed_ms) AS incident
      FROM paused)
GROUP BY incident
