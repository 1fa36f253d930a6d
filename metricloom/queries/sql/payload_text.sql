SELECT server_id, partition_no, msg_offset, text AS payload_text FROM messages
