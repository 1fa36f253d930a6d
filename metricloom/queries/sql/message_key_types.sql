SELECT key, CASE WHEN count(DISTINCT nullif(json_type, 'null')) > 1 THEN 'mixed'
                 ELSE coalesce(min(nullif(json_type, 'null')), 'null') END AS json_type,
       count(*) AS n_messages, count(DISTINCT server_id) AS n_servers,
       min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM message_members GROUP BY key
