SELECT server_id, partition_no, msg_offset, snapshot_ts, CASE WHEN object IS NULL THEN reason END AS problem,
       key, json_type, CASE WHEN json_type = 'number' THEN CAST(member_text AS DOUBLE) END AS number,
       CASE WHEN json_type <> 'number' THEN member_text END AS text
FROM messages LEFT JOIN message_members USING (server_id, partition_no, msg_offset)
