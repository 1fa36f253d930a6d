SELECT series_id, gap_start, ts AS gap_end, server_id, job, instance, epoch_ms(ts) - epoch_ms(gap_start) AS gap_ms,
       (gap_ms + 7500) // 15000 - 1 AS n_missed
FROM (SELECT *, lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS gap_start FROM samples WHERE metric = 'up')
WHERE gap_ms > 22500
