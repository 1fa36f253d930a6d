WITH readings AS (
    SELECT server_id, snapshot_ts AS ts, used.num / cap.num AS ratio
    FROM (FROM first_numbers WHERE metric = 'jvm_heap_used_bytes') used
    JOIN (FROM first_numbers WHERE metric = 'jvm_heap_limit_bytes' AND num > 0) cap USING (server_id, snapshot_ts)),
marked AS (
    SELECT *, coalesce(lag(ratio) OVER w > 0.8 AND ts - lag(ts) OVER w <= INTERVAL 60 SECOND, false) AS continues
    FROM readings WINDOW w AS (PARTITION BY server_id ORDER BY ts)),
high AS (
    SELECT *, max(ts) FILTER (NOT continues) OVER (PARTITION BY server_id ORDER BY ts) AS started_at
    FROM marked WHERE ratio > 0.8)
SELECT server_id, started_at, min(ts) FILTER (ts >= started_at + INTERVAL 60 SECOND) AS fired_at, max(ts) AS last_at,
       max(ratio) AS peak_ratio
FROM high GROUP BY server_id, started_at HAVING fired_at IS NOT NULL
