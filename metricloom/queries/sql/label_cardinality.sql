WITH labels AS (
    SELECT DISTINCT series_id, metric, label.label_name, label.label_value
    FROM (SELECT series_id, metric, unnest(list_concat(other_labels, [{label_name: 'job', label_value: job},
                                                                      {label_name: 'instance',
                                                                      label_value: instance}])) AS label
          FROM metric_series)
    WHERE label.label_name IS NOT NULL AND label.label_value IS NOT NULL)
SELECT metric, label_name, count(DISTINCT series_id) AS n_series, count(DISTINCT label_value) AS n_values,
       first(label_value ORDER BY n DESC, label_value) AS top_value, max(n) AS top_series,
       CAST(max(strlen(label_value)) AS INT) AS max_value_bytes
FROM (SELECT *, count(*) OVER (PARTITION BY metric, label_name, label_value) AS n FROM labels)
GROUP BY metric, label_name
