SELECT server_id, partition_no, msg_offset, metric, snapshot_ts, value_text FROM snapshot_values
