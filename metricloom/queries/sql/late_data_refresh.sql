WITH arrivals AS (
    SELECT server_id, series_id, metric, job, ts, CAST(ts AS DATE) AS export_day,
           time_bucket(INTERVAL 12 HOUR, coalesce(received_at, ts), TIMESTAMP '1970-01-01') AS arrived
    FROM samples),
loads AS (
    SELECT arrived AS load_start, server_id, export_day, count(*) AS n_new FROM arrivals GROUP BY ALL),
so_far AS (
    FROM loads JOIN arrivals USING (server_id, export_day) WHERE arrived <= load_start),
firsts AS (
    FROM so_far QUALIFY series_id = min(series_id) OVER (PARTITION BY load_start, server_id, export_day, metric)),
cells AS (
    SELECT *, dense_rank() OVER (PARTITION BY load_start, server_id, export_day ORDER BY metric DESC) AS from_right
    FROM firsts WHERE job = 'app' AND metric NOT IN ('time', 'timestamp')),
marked AS (
    SELECT *, from_right = row_number() OVER (PARTITION BY load_start, server_id, ts ORDER BY from_right) AS is_filled
    FROM cells),
sizes AS (
    SELECT load_start, server_id, export_day, max(from_right) AS width,
           count(*) FILTER (from_right = 1) AS height, count(*) FILTER (is_filled) AS filled
    FROM marked GROUP BY ALL),
stored AS (
    SELECT load_start, server_id, export_day, n_new, count(*) AS n_stored FROM so_far GROUP BY ALL)
SELECT load_start, server_id, export_day, n_new, n_stored, CAST(coalesce(width, 0) AS INT) AS n_columns,
       coalesce(height, 0) AS n_rows, coalesce(filled, 0) AS n_filled
FROM stored LEFT JOIN sizes USING (load_start, server_id, export_day)
