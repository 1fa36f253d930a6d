WITH taken AS (
    SELECT time_bucket(INTERVAL 12 HOUR, broker_ts) AS load_start, count(*) AS n_messages,
           count(*) FILTER (object IS NULL) AS n_corrupt,
           count(*) FILTER (object IS NOT NULL AND snapshot_ts IS NULL) AS n_untimed
    FROM messages GROUP BY ALL),
fates AS (
    SELECT time_bucket(INTERVAL 12 HOUR, broker_ts) AS load_start,
           CASE WHEN field_name IS NULL THEN 'undeclared'
                WHEN field_type = 'int' AND TRY_CAST(whole AS INT) IS NULL THEN 'misfit'
                ELSE 'decoded' END AS fate
    FROM message_values LEFT JOIN snapshot_fields ON metric = field_name WHERE metric <> 'timestamp')
SELECT load_start, n_messages, n_corrupt, n_untimed, count(*) FILTER (fate = 'undeclared') AS n_undeclared,
       count(*) FILTER (fate = 'misfit') AS n_misfits, count(*) FILTER (fate = 'decoded') AS n_decoded
FROM taken LEFT JOIN fates USING (load_start) GROUP BY ALL
