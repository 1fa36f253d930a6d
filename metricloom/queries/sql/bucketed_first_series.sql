SELECT server_id, metric, min(series_id) AS series_id, arg_min_null(job, series_id) AS job FROM last_day GROUP BY ALL
