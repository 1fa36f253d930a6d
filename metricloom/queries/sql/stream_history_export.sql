WITH firsts AS (
    SELECT *, ts >= TIMESTAMP '2025-03-02 12:01:00' AS choice FROM samples
    QUALIFY series_id = min(series_id) OVER (PARTITION BY server_id, choice, metric)),
cells AS (
    SELECT *, dense_rank() OVER (PARTITION BY server_id, choice ORDER BY metric) AS column_no,
           coalesce(received_at, ts) BETWEEN ts - INTERVAL 1 MINUTE AND ts + INTERVAL 10 MINUTE AS is_counted
    FROM firsts WHERE job = 'app' AND metric NOT IN ('time', 'timestamp')),
times AS (
    SELECT server_id, choice, ts FROM cells
    QUALIFY column_no = max(column_no) OVER (PARTITION BY choice, server_id) AND is_counted),
grid AS (
    SELECT server_id, ts, metric, column_no,
           CASE WHEN bool_and(value_text IS NOT NULL) OVER (PARTITION BY server_id, ts ORDER BY column_no DESC)
                THEN value_text END AS cell
    FROM times JOIN (SELECT DISTINCT server_id, choice, metric, column_no FROM cells) USING (choice, server_id)
    LEFT JOIN (FROM cells WHERE is_counted) USING (choice, server_id, ts, metric, column_no))
SELECT sha256(string_agg(strlen(metric) || ':' || metric, '' ORDER BY column_no))[:32] AS layout_id, server_id, ts,
       CAST(count(*) AS INT) AS n_columns,
       '{' || string_agg(to_json(metric) || ':' || coalesce(to_json(cell), 'null'), ',' ORDER BY column_no) || '}'
           AS cells
FROM grid GROUP BY server_id, ts
