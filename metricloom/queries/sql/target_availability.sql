SELECT CASE grouping(job, sample_day) WHEN 0 THEN 'job_day' WHEN 1 THEN 'job' ELSE 'all' END AS level, job, sample_day,
       count(DISTINCT series_id) AS n_series, count(DISTINCT series_id) FILTER (value_text = '0') AS n_series_failing,
       count(*) AS n_scrapes, count(*) FILTER (value_text = '0') AS n_failed,
       count(*) FILTER (value_text = '1') / count(*) AS availability
FROM (SELECT *, CAST(ts AS DATE) AS sample_day FROM samples WHERE metric = 'up' AND value_text IN ('0', '1'))
GROUP BY ROLLUP (job, sample_day) HAVING count(*) > 0
