WITH cells AS (
    SELECT server_id, metric, ts, value_text,
           dense_rank() OVER (PARTITION BY server_id ORDER BY catalog_pos) AS column_no
    FROM accepted JOIN catalog USING (server_id, metric) WHERE kind = 'range'),
columns AS (SELECT DISTINCT server_id, metric, column_no FROM cells),
times AS (
    SELECT server_id, ts FROM cells QUALIFY column_no = max(column_no) OVER (PARTITION BY server_id)),
grid AS (
    SELECT server_id, ts, metric, column_no,
           CASE WHEN bool_and(value_text IS NOT NULL) OVER (PARTITION BY server_id, ts ORDER BY column_no DESC)
                THEN value_text END AS cell
    FROM times JOIN columns USING (server_id)
    LEFT JOIN cells USING (server_id, ts, metric, column_no))
SELECT server_id, ts, CAST(count(*) AS INT) AS n_columns,
       string_agg(coalesce(cell, ''), ',' ORDER BY column_no) AS cells
FROM grid GROUP BY server_id, ts
