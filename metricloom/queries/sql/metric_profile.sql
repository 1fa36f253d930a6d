SELECT metric, count(DISTINCT series_id) AS n_series, count(*) AS n_samples,
       count(DISTINCT series_id) FILTER (is_constant) AS n_constant_series, count(*) - count(num) AS n_not_finite,
       count(*) FILTER (value_text = '-1') AS n_unknown,
       count(*) FILTER (num < -2147483648 OR num > 2147483647) AS n_over_int32,
       min(num) FILTER (value_text <> '-1') AS min_value, max(num) FILTER (value_text <> '-1') AS max_value
FROM (SELECT *, min(value_text) OVER w = max(value_text) OVER w AS is_constant FROM samples
      WINDOW w AS (PARTITION BY series_id))
GROUP BY metric
