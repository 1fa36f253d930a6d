WITH cells AS (
    SELECT server_id, metric, ts, value_text,
           CAST(dense_rank() OVER (PARTITION BY server_id ORDER BY catalog_pos) AS INT) AS column_no
    FROM accepted JOIN catalog USING (server_id, metric) WHERE kind = 'range'),
columns AS (SELECT DISTINCT server_id, metric, column_no FROM cells),
times AS (
    SELECT server_id, ts FROM cells QUALIFY column_no = max(column_no) OVER (PARTITION BY server_id))
SELECT server_id, ts, metric AS column_name, column_no,
       CASE WHEN bool_and(cells.value_text IS NOT NULL) OVER (PARTITION BY server_id, ts ORDER BY column_no DESC)
            THEN cells.value_text END AS value_text
FROM times JOIN columns USING (server_id)
LEFT JOIN cells USING (server_id, ts, metric, column_no)
