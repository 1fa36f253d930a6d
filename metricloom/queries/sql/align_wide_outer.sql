WITH cells AS (
    FROM samples WHERE job = 'app' AND instance IS NOT NULL AND metric IN (
        'java_gc_last_pause_millis', 'java_os_cpu_load', 'java_os_free_memory_bytes',
        'jvm_gc_gain_ratio', 'jvm_heap_limit_bytes', 'jvm_heap_used_bytes', 'jvm_threads_live',
        'process_cpu_used_seconds_total')
    QUALIFY series_id = min(series_id) OVER (PARTITION BY server_id, instance, metric, ts))
SELECT server_id, instance, ts,
       max(num) FILTER (metric = 'java_gc_last_pause_millis') AS java_gc_last_pause_millis,
       max(num) FILTER (metric = 'java_os_cpu_load') AS java_os_cpu_load,
       max(num) FILTER (metric = 'java_os_free_memory_bytes') AS java_os_free_memory_bytes,
       max(num) FILTER (metric = 'jvm_gc_gain_ratio') AS jvm_gc_gain_ratio,
       max(num) FILTER (metric = 'jvm_heap_limit_bytes') AS jvm_heap_limit_bytes,
       max(num) FILTER (metric = 'jvm_heap_used_bytes') AS jvm_heap_used_bytes,
       max(num) FILTER (metric = 'jvm_threads_live') AS jvm_threads_live,
       max(num) FILTER (metric = 'process_cpu_used_seconds_total') AS process_cpu_used_seconds_total
FROM cells GROUP BY server_id, instance, ts
