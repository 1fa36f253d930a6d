SELECT server_id, partition_no, msg_offset, broker_ts, reason, CAST(octet_length(payload) AS INT) AS n_bytes
FROM messages WHERE reason IS NOT NULL
