SELECT server_id, snapshot_ts, count(*) AS n_deliveries
FROM (SELECT server_id, snapshot_ts FROM snapshots UNION ALL SELECT server_id, snapshot_ts FROM polled_snapshots)
GROUP BY ALL
