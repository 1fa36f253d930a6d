SELECT series_id, resolution_s, time_bucket(to_seconds(resolution_s), ts) AS window_start,
       count(*) AS n_samples, count(num) AS n_finite, min(num) AS min_value, max(num) AS max_value,
       avg(num) AS mean_value,
       arg_max(num, ts) FILTER (num IS NOT NULL) AS last_value
FROM (SELECT *, unnest([300, 3600]) AS resolution_s FROM raw_samples) GROUP BY ALL
