WITH matched AS (
    SELECT v.server_id, v.metric, v.value_text, first(s.value_text ORDER BY s.series_id, s.ts DESC) AS stored_text
    FROM snapshot_values v LEFT JOIN samples s
      ON s.server_id = v.server_id AND s.metric = v.metric AND s.ts <= v.snapshot_ts
          AND s.ts > v.snapshot_ts - INTERVAL 5 MINUTE
    GROUP BY v.server_id, v.partition_no, v.msg_offset, v.metric, v.value_text)
SELECT server_id, metric, count(*) AS n_values, count(*) FILTER (stored_text = value_text) AS n_equal,
       count(*) FILTER (stored_text <> value_text) AS n_different, count(*) - count(stored_text) AS n_unmatched
FROM matched GROUP BY ALL
