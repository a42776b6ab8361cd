SELECT processed_ms // 300000 * 300000 AS window_start_ms, count(*) AS failures,
       list(processed_ms ORDER BY processed_ms)[3] AS triggered_ms, max(processed_ms) AS last_ms
FROM ({{server_failures}}) GROUP BY window_start_ms HAVING failures >= 3
