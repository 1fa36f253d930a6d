SELECT DISTINCT server_id, metric, series_id, job FROM last_day_firsts
