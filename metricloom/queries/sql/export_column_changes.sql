WITH steps AS (
    SELECT *, lag(day) OVER (PARTITION BY server_id ORDER BY day) AS previous_day
    FROM (SELECT DISTINCT server_id, day FROM daily_columns) QUALIFY previous_day IS NOT NULL),
earlier AS (
    SELECT server_id, day AS previous_day, metric, column_no AS previous_column_no, series_id AS previous_series_id
    FROM daily_columns)
SELECT server_id, day, previous_day, metric,
       CASE WHEN previous_column_no IS NULL THEN 'added' WHEN column_no IS NULL THEN 'removed'
            WHEN series_id <> previous_series_id THEN 'replaced'
            WHEN column_no <> previous_column_no THEN 'moved' END AS change,
       column_no, previous_column_no, series_id, previous_series_id
FROM (FROM daily_columns JOIN steps USING (server_id, day))
FULL JOIN (FROM earlier JOIN steps USING (server_id, previous_day)) USING (server_id, day, previous_day, metric)
WHERE change IS NOT NULL
