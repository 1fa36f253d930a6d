WITH cells AS (
    FROM samples WHERE job = 'app' AND instance IS NOT NULL AND metric IN (
        'java_os_cpu_load', 'jvm_heap_used_bytes', 'jvm_threads_live', 'process_started_seconds',
        'scrape_took_seconds', 'up')
    QUALIFY series_id = min(series_id) OVER (PARTITION BY server_id, instance, metric, ts))
SELECT server_id, instance, ts,
       max(value_text) FILTER (metric = 'java_os_cpu_load') AS java_os_cpu_load,
       max(value_text) FILTER (metric = 'jvm_heap_used_bytes') AS jvm_heap_used_bytes,
       max(value_text) FILTER (metric = 'jvm_threads_live') AS jvm_threads_live,
       max(value_text) FILTER (metric = 'process_started_seconds') AS process_started_seconds,
       max(value_text) FILTER (metric = 'scrape_took_seconds') AS scrape_took_seconds,
       max(value_text) FILTER (metric = 'up') AS up
FROM cells GROUP BY server_id, instance, ts
