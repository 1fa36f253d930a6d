SELECT server_id, tick, ts AS snapshot_ts, metric AS first_metric, epoch_ms(ts) - epoch_ms(tick) AS lag_ms
FROM polled JOIN catalog USING (server_id, metric)
QUALIFY catalog_pos = min(catalog_pos) OVER (PARTITION BY server_id, tick)
