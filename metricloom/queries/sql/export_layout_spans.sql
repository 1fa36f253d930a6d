WITH days AS (
    SELECT server_id, day, CAST(count(*) AS INT) AS n_columns,
           sha256(string_agg(strlen(metric) || ':' || metric, '' ORDER BY column_no))[:32] AS layout_id
    FROM daily_columns GROUP BY server_id, day),
marked AS (
    SELECT *, layout_id IS DISTINCT FROM lag(layout_id) OVER (PARTITION BY server_id ORDER BY day) AS is_new FROM days)
SELECT server_id, span_no, layout_id, n_columns, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY server_id ORDER BY day) AS span_no FROM marked)
GROUP BY ALL
