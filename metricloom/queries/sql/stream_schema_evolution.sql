WITH fields AS (
    SELECT metric, ['bigint', 'double', 'string'][max(width)] AS field_type, min(broker_ts) AS added_at,
           first(broker_ts ORDER BY width DESC, broker_ts) AS typed_at
    FROM value_widths GROUP BY metric)
SELECT server_id, partition_no, msg_offset, metric AS field_name, field_type, added_at, typed_at,
       CASE WHEN field_type = 'bigint' THEN whole END AS long_value,
       CASE WHEN field_type = 'double' THEN num END AS double_value,
       CASE WHEN field_type = 'string' THEN value_text END AS text_value
FROM value_widths JOIN fields USING (metric)
