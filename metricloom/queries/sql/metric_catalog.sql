SELECT metric, CAST(row_number() OVER (ORDER BY metric) AS INT) AS catalog_pos, coalesce(n_catalogs, 0) AS n_catalogs,
       coalesce(n_series, 0) AS n_series, coalesce(n_app_series, 0) AS n_app_series, coalesce(n_jobs, 0) AS n_jobs
FROM (SELECT metric, count(*) AS n_catalogs FROM catalog GROUP BY metric)
FULL JOIN (SELECT metric, count(*) AS n_series, count(*) FILTER (job = 'app') AS n_app_series,
                  count(DISTINCT job) AS n_jobs
           FROM metric_series GROUP BY metric) USING (metric)
