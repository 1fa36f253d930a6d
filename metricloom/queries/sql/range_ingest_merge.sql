WITH stored_labels AS (
    SELECT series_id, label.label_name AS name, label.label_value AS value
    FROM (SELECT series_id, unnest(list_concat(other_labels, [{label_name: 'job', label_value: job},
                                                              {label_name: 'instance', label_value: instance}]))
                                                                  AS label
          FROM metric_series)),
stored_identity AS (
    SELECT series_id, coalesce(string_agg(name || '=' || value, ',' ORDER BY name, value) FILTER (name <> '__name__'),
           '') AS label_text
    FROM stored_labels GROUP BY series_id),
fetched_labels AS (
    SELECT response_id, place AS series_pos, unnest(json_keys(entry, '$.metric')) AS name,
           unnest(json_extract_string(entry, '$.metric.*')) AS value
    FROM listed WHERE kind = 'range' AND is_used),
fetched_identity AS (
    SELECT response_id, series_pos,
           coalesce(string_agg(name || '=' || value, ',' ORDER BY name, value) FILTER (name <> '__name__'),
           '') AS label_text
    FROM fetched_labels GROUP BY response_id, series_pos),
old_rows AS (
    SELECT server_id, metric, label_text, ts, arg_max(value_text, series_id) AS old_text
    FROM samples JOIN stored_identity USING (series_id) GROUP BY ALL),
new_rows AS (
    SELECT server_id, metric, label_text, ts, arg_min(value_text, series_pos) AS new_text
    FROM fetched JOIN fetched_identity USING (response_id, series_pos) WHERE kind = 'range' GROUP BY ALL)
SELECT server_id, metric, label_text, ts, coalesce(new_text, old_text) AS value_text,
       CASE WHEN new_text IS NULL THEN 'stored' WHEN old_text IS NULL THEN 'inserted'
            WHEN new_text = old_text THEN 'confirmed' ELSE 'updated' END AS origin
FROM old_rows FULL JOIN new_rows USING (server_id, metric, label_text, ts)
