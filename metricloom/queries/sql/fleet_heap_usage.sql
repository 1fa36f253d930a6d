WITH cells AS (
    FROM samples WHERE instance IS NOT NULL AND num IS NOT NULL
    QUALIFY series_id = min(series_id) OVER (PARTITION BY server_id, job, instance, metric, ts)),
readings AS (
    SELECT server_id, job, instance, ts, max(num) FILTER (metric = 'jvm_heap_used_bytes') AS used,
           max(num) FILTER (metric = 'jvm_heap_limit_bytes') AS cap
    FROM cells GROUP BY server_id, job, instance, ts HAVING used IS NOT NULL AND cap > 0
    QUALIFY ts = max(ts) OVER (PARTITION BY server_id, job, instance, date_trunc('minute', ts)))
SELECT job, date_trunc('minute', ts) AS minute_start, count(*) AS n_targets, sum(used) AS used_bytes,
       sum(cap) AS limit_bytes,
       sum(used) / sum(cap) AS used_ratio, count(*) FILTER (used / cap > 0.8) AS n_near_full
FROM readings GROUP BY ALL
