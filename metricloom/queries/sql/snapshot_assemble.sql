SELECT server_id, tick,
       CAST(row_number() OVER (PARTITION BY server_id, tick ORDER BY catalog_pos) - 1 AS INT) AS place,
       metric, value_text
FROM polled JOIN catalog USING (server_id, metric)
