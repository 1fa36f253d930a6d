SELECT series_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, server_id, metric, sum(increase) AS increase,
       sum(step_ms) / 1000 AS covered_s, sum(increase) / (sum(step_ms) / 1000) AS rate_per_s,
       count(*) FILTER (num < old) AS n_resets
FROM counter_steps GROUP BY ALL
