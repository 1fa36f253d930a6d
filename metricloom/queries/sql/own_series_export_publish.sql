WITH own AS (
    SELECT * FROM fetched JOIN catalog USING (server_id, metric)
    WHERE is_used AND job = 'app' AND metric NOT IN ('time', 'timestamp')
    QUALIFY series_pos = min(series_pos) OVER (PARTITION BY kind, response_id)),
cells AS (
    SELECT *, dense_rank() OVER (PARTITION BY server_id ORDER BY catalog_pos DESC) AS from_right
    FROM own WHERE kind = 'range'),
filled AS (
    FROM cells QUALIFY from_right = row_number() OVER (PARTITION BY server_id, ts ORDER BY from_right)),
held AS (
    SELECT 'export' AS kind, server_id, ts, metric, value_text, catalog_pos, series_pos FROM filled
    UNION ALL
    SELECT 'snapshot', server_id, tick, metric, value_text, catalog_pos, series_pos FROM own WHERE kind = 'instant')
SELECT kind, server_id, ts, string_agg(metric || '=' || value_text, ',' ORDER BY catalog_pos) AS pairs,
       CAST(count(*) FILTER (series_pos > 0) AS INT) AS n_rescued
FROM held GROUP BY kind, server_id, ts
