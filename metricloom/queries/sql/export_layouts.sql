SELECT layout_id, n_columns, array_to_string(metrics, ',') AS column_names, count(*) AS n_servers,
       min(server_id) AS first_server
FROM layouts GROUP BY ALL
