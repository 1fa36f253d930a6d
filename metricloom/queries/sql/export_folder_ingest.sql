WITH firsts AS (
    SELECT *, CAST(ts AS DATE) AS export_day FROM samples
    QUALIFY series_id = min(series_id) OVER (PARTITION BY server_id, export_day, metric)),
cells AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY server_id, export_day ORDER BY metric) AS INT) AS column_no,
           dense_rank() OVER (PARTITION BY server_id, export_day ORDER BY metric DESC) AS from_right
    FROM firsts WHERE job = 'app' AND metric NOT IN ('time', 'timestamp')),
filled AS (
    FROM cells QUALIFY from_right = row_number() OVER (PARTITION BY server_id, ts ORDER BY from_right))
SELECT server_id, metric, ts, export_day, column_no, value_text FROM filled WHERE value_text <> ''
