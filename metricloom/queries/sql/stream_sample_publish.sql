WITH firsts AS (
    FROM closed_ticks JOIN metric_series USING (series_id)
    QUALIFY series_id = min(series_id) OVER (PARTITION BY server_id, metric, tick))
SELECT server_id, tick, CAST(count(*) AS INT) AS n_metrics,
       string_agg(metric || '=' || value_text, ',' ORDER BY metric) AS pairs
FROM firsts WHERE job = 'app' AND metric NOT IN ('time', 'timestamp') GROUP BY server_id, tick
