SELECT server_id, metric, date_trunc('minute', snapshot_ts) - to_minutes(back) AS window_start,
       count(*) AS n_values, min(num) AS min_value, max(num) AS max_value, avg(num) AS mean_value
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS back FROM first_numbers) GROUP BY ALL
