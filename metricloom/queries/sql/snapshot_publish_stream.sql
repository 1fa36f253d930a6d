SELECT server_id, tick, snapshot_ts, n_metrics, pairs, payload FROM polled_snapshots
