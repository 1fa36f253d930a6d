SELECT server_id, metric, catalog_pos, count(ts) > 0 AS is_active, count(DISTINCT series_id) AS n_series,
       count(ts) AS n_samples, max(ts) AS last_ts
FROM catalog LEFT JOIN last_day USING (server_id, metric) GROUP BY ALL
