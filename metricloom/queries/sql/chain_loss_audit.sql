WITH cells AS (FROM exported),
columns AS (SELECT DISTINCT server_id, metric, column_no FROM cells),
times AS (
    SELECT server_id, ts FROM cells QUALIFY column_no = max(column_no) OVER (PARTITION BY server_id)),
grid AS (
    SELECT server_id, ts, metric, column_no,
           CASE WHEN bool_and(value_text IS NOT NULL) OVER (PARTITION BY server_id, ts ORDER BY column_no DESC)
                THEN value_text END AS cell
    FROM times JOIN columns USING (server_id)
    LEFT JOIN cells USING (server_id, ts, metric, column_no))
SELECT server_id, metric, column_no, count(*) AS n_samples, count(cell) AS n_filled,
       count(grid.ts) - count(cell) AS n_blanked, count(*) - count(grid.ts) AS n_dropped
FROM cells LEFT JOIN grid USING (server_id, ts, metric, column_no) GROUP BY ALL
