WITH times AS (
    SELECT server_id, snapshot_ts AS ts, count(*) AS n,
           coalesce(snapshot_ts - lag(snapshot_ts)
               OVER (PARTITION BY server_id ORDER BY snapshot_ts) >= INTERVAL 60 SECOND, true) AS opens
    FROM snapshots GROUP BY server_id, snapshot_ts)
SELECT server_id, session_start, max(ts) AS session_end, count(*) AS n_times, CAST(sum(n) AS BIGINT) AS n_messages
FROM (SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY server_id ORDER BY ts) AS session_start FROM times)
GROUP BY ALL
