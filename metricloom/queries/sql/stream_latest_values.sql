SELECT server_id, metric, snapshot_ts, min(snapshot_ts) OVER (PARTITION BY server_id, metric) AS first_ts, value_text,
       snapshot_ts <= newest - INTERVAL 5 MINUTE AS is_stale
FROM snapshot_values JOIN (SELECT server_id, max(snapshot_ts) AS newest FROM snapshots GROUP BY ALL) USING (server_id)
QUALIFY row_number() OVER (PARTITION BY server_id, metric ORDER BY snapshot_ts DESC, partition_no, msg_offset) = 1
