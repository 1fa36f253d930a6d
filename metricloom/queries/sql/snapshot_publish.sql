SELECT server_id, tick, arg_min(ts, catalog_pos) AS snapshot_ts, CAST(count(*) AS INT) AS n_metrics,
       string_agg(metric || '=' || value_text, ',' ORDER BY catalog_pos) AS pairs,
       '{"timestamp":' || printf('%.3f', epoch(arg_min(ts, catalog_pos))) || ','
           || string_agg(to_json(metric) || ':' || to_json(value_text), ',' ORDER BY catalog_pos) || '}' AS payload
FROM polled JOIN catalog USING (server_id, metric) GROUP BY server_id, tick
