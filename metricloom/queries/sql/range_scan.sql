SELECT server_id, metric, series_pos, ts, job, instance,
       CAST(len(list_filter(json_keys(labels), lambda name: name <> '__name__')) AS INT) AS n_labels,
       value_text, num AS value_num
FROM fetched WHERE kind = 'range' AND is_used
