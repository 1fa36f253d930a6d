SELECT kind, response_id, r.server_id, r.http_status,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'not_json'
            WHEN r.entries IS NULL THEN 'no_data'
            WHEN len(r.entries) = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       CAST(len(r.entries) AS INT) AS n_entries, coalesce(is_used, false) AS is_used
FROM responses r LEFT JOIN readable USING (kind, response_id)
