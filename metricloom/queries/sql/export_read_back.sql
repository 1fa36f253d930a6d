SELECT export_id, file_name, line_no, column_no, server_id, metric, ts, value_text FROM export_cells
