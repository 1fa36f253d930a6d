SELECT server_id, partition_no, msg_offset, field_name, field_type,
       CASE field_type WHEN 'bigint' THEN whole IS NOT NULL
                       WHEN 'double' THEN regexp_full_match(value_text,
                       '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|[+-]Inf')
                       ELSE true END AS fits,
       CASE WHEN field_type = 'bigint' THEN whole END AS long_value,
       CASE WHEN field_type = 'double' THEN num END AS double_value
FROM message_values JOIN learned_fields ON metric = field_name
