SELECT server_id, snapshot_ts, partition_no, msg_offset, broker_ts, n_keys - 1 AS n_metrics,
       count(*) OVER (PARTITION BY server_id, snapshot_ts) AS n_copies
FROM snapshots
QUALIFY row_number() OVER (PARTITION BY server_id, snapshot_ts ORDER BY broker_ts, partition_no, msg_offset) = 1
