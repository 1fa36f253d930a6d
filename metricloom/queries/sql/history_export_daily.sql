WITH firsts AS (
    SELECT *, CAST(ts AS DATE) AS export_day FROM samples
    QUALIFY series_id = min(series_id) OVER (PARTITION BY server_id, export_day, metric)),
cells AS (
    SELECT *, dense_rank() OVER (PARTITION BY server_id, export_day ORDER BY metric) AS column_no
    FROM firsts WHERE job = 'app' AND metric NOT IN ('time', 'timestamp')),
columns AS (SELECT DISTINCT server_id, export_day, metric, column_no FROM cells),
times AS (
    SELECT server_id, export_day, ts FROM cells
    QUALIFY column_no = max(column_no) OVER (PARTITION BY export_day, server_id)),
grid AS (
    SELECT server_id, export_day, ts, metric, column_no,
           CASE WHEN bool_and(value_text IS NOT NULL) OVER (PARTITION BY server_id, ts ORDER BY column_no DESC)
                THEN value_text END AS cell
    FROM times JOIN columns USING (export_day, server_id)
    LEFT JOIN cells USING (export_day, server_id, ts, metric, column_no))
SELECT server_id, export_day, string_agg(DISTINCT metric, ',' ORDER BY metric) AS column_names,
       count(DISTINCT ts) AS n_rows, count(cell) AS n_filled, min(ts) AS first_ts, max(ts) AS last_ts
FROM grid GROUP BY server_id, export_day
