WITH marked AS (
    SELECT *, value_text IS DISTINCT FROM lag(value_text)
               OVER (PARTITION BY server_id, metric ORDER BY snapshot_ts) AS opens
    FROM snapshot_values WHERE is_first),
dated AS (
    SELECT *, max(snapshot_ts) FILTER (opens) OVER (PARTITION BY server_id, metric ORDER BY snapshot_ts) AS valid_from
    FROM marked)
SELECT server_id, metric, valid_from,
       lead(valid_from) OVER (PARTITION BY server_id, metric ORDER BY valid_from) AS valid_to,
       max(snapshot_ts) AS last_seen, value_text, count(*) AS n_snapshots
FROM dated GROUP BY server_id, metric, valid_from, value_text
