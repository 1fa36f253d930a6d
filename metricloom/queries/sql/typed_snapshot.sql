SELECT server_id, partition_no, msg_offset, field_name, field_type,
       field_type = 'string' OR TRY_CAST(whole AS INT) IS NOT NULL AS fits,
       CASE WHEN field_type = 'int' AND fits THEN whole END AS long_value
FROM message_values JOIN snapshot_fields ON metric = field_name WHERE metric <> 'timestamp'
