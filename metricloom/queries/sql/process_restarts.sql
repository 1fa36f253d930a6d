WITH changes AS (
    SELECT server_id, instance, ts AS seen_at, lag(ts) OVER w AS last_seen_before, lag(value_text) OVER w AS old_start,
           value_text AS new_start, epoch_ms(lag(ts) OVER w) / 1000 - lag(num) OVER w AS old_uptime_s
    FROM target_values WHERE metric = 'process_started_seconds'
    WINDOW w AS (PARTITION BY server_id, instance ORDER BY ts) QUALIFY num <> lag(num) OVER w)
SELECT c.*, arg_max(heap.num, heap.ts) AS last_heap_bytes
FROM changes c LEFT JOIN (FROM target_values WHERE metric = 'jvm_heap_used_bytes') heap
  ON heap.server_id = c.server_id AND heap.instance = c.instance
 AND heap.ts BETWEEN c.last_seen_before - INTERVAL 5 MINUTE AND c.last_seen_before
GROUP BY ALL
