WITH cells AS (
    FROM samples WHERE job = 'app' AND instance IS NOT NULL
    QUALIFY series_id = min(series_id) OVER (PARTITION BY server_id, instance, metric, ts))
SELECT server_id, instance, ts, heap.value_text AS jvm_heap_used_bytes, scrape.value_text AS up
FROM (FROM cells WHERE metric = 'jvm_heap_used_bytes') heap
RIGHT JOIN (FROM cells WHERE metric = 'up') scrape USING (server_id, instance, ts)
