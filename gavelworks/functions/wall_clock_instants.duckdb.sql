-- The instant of each wall_ms in a relation wall_clocks. DuckDB takes the later of a repeated hour.
SELECT wall_ms,
       CASE WHEN timezone('America/New_York', later - INTERVAL 1 HOUR) = epoch_ms(wall_ms)
            THEN later - INTERVAL 1 HOUR ELSE later END AS instant
FROM (SELECT DISTINCT wall_ms, timezone('America/New_York', epoch_ms(wall_ms)) AS later
      FROM wall_clocks)
