WITH fields AS (
    SELECT coalesce(field_name, metric) AS field_name, field_type, count(metric) AS n_messages,
           count(DISTINCT server_id) AS n_servers,
           count(metric) FILTER (field_type = 'int' AND TRY_CAST(whole AS INT) IS NULL) AS n_misfits,
           min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
    FROM snapshot_fields FULL JOIN message_values ON metric = field_name
    WHERE field_type IS NOT NULL OR metric <> 'timestamp' GROUP BY 1, 2)
SELECT field_name, field_type,
       CASE WHEN field_type IS NULL THEN 'undeclared' WHEN n_messages = 0 THEN 'unseen'
            WHEN n_misfits > 0 THEN 'mistyped' ELSE 'ok' END AS status,
       n_messages, n_servers, n_misfits, first_seen, last_seen
FROM fields
