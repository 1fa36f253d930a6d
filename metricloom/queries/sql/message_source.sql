SELECT server_id, partition_no, msg_offset, topic, broker_ts, ts_type, CAST(octet_length(payload) AS INT) AS n_bytes
FROM messages
