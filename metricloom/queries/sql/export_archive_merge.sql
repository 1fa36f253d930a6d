SELECT server_id, metric, ts,
       first(value_text ORDER BY run_at DESC, export_id DESC, value_text DESC) AS value_text,
       first(export_id ORDER BY run_at DESC, export_id DESC) AS export_id,
       count(DISTINCT export_id) AS n_exports, count(DISTINCT value_text) > 1 AS has_conflict
FROM export_cells WHERE metric IS NOT NULL GROUP BY server_id, metric, ts
