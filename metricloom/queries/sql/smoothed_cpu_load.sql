WITH RECURSIVE loads AS (
    SELECT series_id, ts, num, row_number() OVER w AS n,
           coalesce(ts - lag(ts) OVER w > INTERVAL 5 MINUTE, true) AS afresh
    FROM samples WHERE metric = 'java_os_cpu_load' AND num IS NOT NULL
    WINDOW w AS (PARTITION BY series_id ORDER BY ts)),
levels AS (
    SELECT series_id, n, ts, num, num AS smoothed, false AS is_spike FROM loads WHERE afresh
    UNION ALL
    SELECT l.series_id, l.n, l.ts, l.num, 0.2 * l.num + 0.8 * p.smoothed, l.num - p.smoothed > 0.25
    FROM levels p JOIN loads l ON l.series_id = p.series_id AND l.n = p.n + 1 AND NOT l.afresh)
SELECT series_id, ts, num AS cpu_load, smoothed, is_spike FROM levels
