SELECT server_id, partition_no, msg_offset, snapshot_ts, n_keys, reason FROM messages
