WITH steps AS (
    SELECT *, lag(num) OVER w AS old, epoch_ms(snapshot_ts) - epoch_ms(lag(snapshot_ts) OVER w) AS step_ms,
           CASE WHEN num < old THEN num ELSE num - old END AS growth
    FROM first_numbers WHERE ends_with(metric, '_total')
    WINDOW w AS (PARTITION BY server_id, metric ORDER BY snapshot_ts))
SELECT server_id, metric, date_trunc('minute', snapshot_ts) AS minute_start, sum(growth) AS increase,
       sum(growth) / (sum(step_ms) / 1000) AS rate_per_s, count(*) FILTER (num < old) AS n_resets
FROM steps WHERE step_ms <= 300000 GROUP BY ALL
