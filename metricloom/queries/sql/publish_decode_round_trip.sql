SELECT server_id, arg_min(ts, metric) AS snapshot_ts, CAST(count(*) AS INT) AS n_metrics,
       max(whole) FILTER (metric = 'java_classes_loaded') AS java_classes_loaded,
       max(num) FILTER (metric = 'java_os_cpu_load') AS java_os_cpu_load,
       max(value_text) FILTER (metric = 'jvm_gc_gain_ratio') AS jvm_gc_gain_ratio,
       max(whole) FILTER (metric = 'jvm_heap_used_bytes') AS jvm_heap_used_bytes,
       max(whole) FILTER (metric = 'jvm_threads_live') AS jvm_threads_live,
       max(whole) FILTER (metric = 'up') AS up
FROM (SELECT *, CASE WHEN regexp_full_match(value_text, '-?[0-9]+') THEN TRY_CAST(value_text AS BIGINT) END AS whole
      FROM polled)
GROUP BY server_id, tick
