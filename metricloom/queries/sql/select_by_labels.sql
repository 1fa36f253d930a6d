WITH labels AS (
    SELECT series_id, list_filter(other_labels, lambda l: l.label_name = 'gc')[1].label_value AS gc,
           list_filter(other_labels, lambda l: l.label_name = 'team')[1].label_value AS team
    FROM metric_series)
SELECT series_id, ts, server_id, metric, instance, team, value_text
FROM last_day JOIN labels USING (series_id)
WHERE metric IN ('jvm_gc_runs_total', 'jvm_gc_pause_seconds_total') AND job = 'app'
  AND gc = 'young' AND team IS DISTINCT FROM 'search'
