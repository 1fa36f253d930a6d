WITH covered AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 10 SECOND, ts), ts + INTERVAL 5 MINUTE, INTERVAL 10 SECOND)) AS tick
    FROM (SELECT server_id, metric, series_id, job, ts, value_text FROM samples)),
current_values AS (
    FROM covered WHERE ts <= tick
    QUALIFY row_number() OVER (PARTITION BY server_id, tick, metric ORDER BY series_id, ts DESC) = 1)
SELECT server_id, tick, CAST(count(*) AS INT) AS n_metrics,
       string_agg(metric || '=' || value_text, ',' ORDER BY metric) AS pairs,
       '{"timestamp":' || printf('%.3f', epoch(tick)) || ','
           || string_agg(to_json(metric) || ':' || to_json(value_text), ',' ORDER BY metric) || '}' AS payload
FROM current_values WHERE job = 'app' AND metric NOT IN ('time', 'timestamp') GROUP BY server_id, tick
