SELECT server_id, ts, CAST(count(*) AS INT) AS n_columns,
       string_agg(coalesce(cell, ''), ',' ORDER BY column_no) AS cells
FROM exported_cells GROUP BY server_id, ts
