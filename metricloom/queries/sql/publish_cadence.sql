WITH marked AS (
    SELECT *, nullif(epoch_ms(snapshot_ts) - epoch_ms(lag(snapshot_ts)
               OVER (PARTITION BY server_id ORDER BY snapshot_ts)), 0) AS gap
    FROM snapshots)
SELECT server_id, count(*) AS n_snapshots, count(DISTINCT snapshot_ts) AS n_times,
       (list(gap ORDER BY gap) FILTER (gap IS NOT NULL))[(count(gap) + 1) // 2] AS median_interval_ms,
       max(gap) AS max_interval_ms, count(*) FILTER (gap > 20000) AS n_stalls,
       CAST(coalesce(sum(gap - 10000) FILTER (gap <= 20000), 0) AS BIGINT) AS drift_ms,
       max(epoch_ms(broker_ts) - epoch_ms(snapshot_ts)) AS max_delay_ms
FROM marked GROUP BY server_id
