WITH marked AS (
    SELECT *, min(series_id) OVER w AS first_series_id, first_value(job) OVER w AS first_job
    FROM last_day WINDOW w AS (PARTITION BY server_id, metric ORDER BY series_id))
SELECT server_id, metric, first_series_id, first_job,
       CASE WHEN metric IN ('time', 'timestamp') THEN 'reserved'
            WHEN first_job IS DISTINCT FROM 'app' THEN 'shadowed'
            WHEN count(DISTINCT series_id) > 1 THEN 'partial'
            ELSE 'complete' END AS outcome,
       count(DISTINCT series_id) AS n_app_series, count(*) AS n_app_samples,
       count(*) FILTER (metric IN ('time', 'timestamp') OR series_id <> first_series_id) AS n_lost
FROM marked WHERE job = 'app' GROUP BY server_id, metric, first_series_id, first_job
