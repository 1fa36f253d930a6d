WITH points AS (
    SELECT server_id, instance, ts, started.num AS started, heap.num AS bytes,
           (epoch_ms(ts) - epoch_ms(max(ts) OVER (PARTITION BY server_id, instance, started.num))) / 1000 AS seconds
    FROM (FROM target_values WHERE metric = 'jvm_heap_used_bytes') heap
    JOIN (FROM target_values WHERE metric = 'process_started_seconds') started USING (server_id, instance, ts))
SELECT server_id, instance, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_points,
       CASE WHEN min(bytes) < max(bytes) THEN regr_slope(bytes, seconds) ELSE 0 END AS slope_bytes_per_s,
       regr_intercept(bytes, seconds) AS fitted_last_bytes,
       CASE WHEN min(bytes) < max(bytes) THEN regr_r2(bytes, seconds) END AS r_squared,
       slope_bytes_per_s > 0 AND r_squared >= 0.5 AS is_leaking
FROM points GROUP BY server_id, instance, started HAVING count(*) >= 20
