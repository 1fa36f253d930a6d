WITH marked AS (
    SELECT *, epoch_ms(received_at) - epoch_ms(ts) AS delay,
           min(received_at) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 1 FOLLOWING
               AND UNBOUNDED FOLLOWING) AS soonest
    FROM raw_samples)
SELECT server_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_samples,
       CAST(sum(n_copies - 1) AS BIGINT) AS n_repeats,
       count(*) - count(received_at) AS n_unknown, count(*) FILTER (delay > 60000) AS n_late,
       count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (soonest < received_at) AS n_overtaken,
       max(delay) AS max_delay_ms
FROM marked GROUP BY ALL
