WITH sent AS (
    SELECT *, num IS NOT NULL AND length(value_text) <= 38
              AND regexp_full_match(value_text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AS is_number
    FROM polled JOIN catalog USING (server_id, metric))
SELECT server_id, tick, metric AS key, if(is_number, 'number', 'string') AS json_type,
       if(is_number, num, NULL) AS number, if(is_number, NULL, value_text) AS text
FROM sent
UNION ALL
SELECT server_id, tick, 'timestamp', 'number', epoch(arg_min(ts, catalog_pos)), NULL FROM sent GROUP BY server_id, tick
