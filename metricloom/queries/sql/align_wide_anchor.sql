WITH own_firsts AS (
    FROM last_day WHERE job = 'app' QUALIFY series_id = min(series_id) OVER (PARTITION BY server_id, metric))
SELECT server_id, ts,
       max(value_text) FILTER (metric = 'java_gc_last_pause_millis') AS java_gc_last_pause_millis,
       max(value_text) FILTER (metric = 'java_os_cpu_load') AS java_os_cpu_load,
       max(value_text) FILTER (metric = 'jvm_gc_runs_total') AS jvm_gc_runs_total,
       max(value_text) FILTER (metric = 'jvm_heap_used_bytes') AS jvm_heap_used_bytes,
       max(value_text) FILTER (metric = 'jvm_threads_live') AS jvm_threads_live,
       max(value_text) FILTER (metric = 'process_cpu_used_seconds_total') AS process_cpu_used_seconds_total,
       max(value_text) FILTER (metric = 'scrape_took_seconds') AS scrape_took_seconds,
       max(value_text) FILTER (metric = 'up') AS up
FROM own_firsts GROUP BY server_id, ts HAVING bool_or(metric = 'up')
