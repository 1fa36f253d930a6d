WITH live AS (
    SELECT server_id, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY server_id ORDER BY snapshot_ts) AS earlier
    FROM snapshots WHERE is_first),
covered AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 10 SECOND, ts), ts + INTERVAL 5 MINUTE, INTERVAL 10 SECOND)) AS tick
    FROM (SELECT server_id, metric, series_id, job, ts, value_text FROM samples)),
current_values AS (
    FROM covered WHERE ts <= tick
    QUALIFY row_number() OVER (PARTITION BY server_id, tick, metric ORDER BY series_id, ts DESC) = 1),
held AS (
    SELECT server_id, snapshot_ts, 'live' AS source, metric, value_text
    FROM live LEFT JOIN (FROM snapshot_values WHERE is_first) USING (server_id, snapshot_ts)
    UNION ALL
    SELECT server_id, tick, 'backfill', metric, value_text
    FROM current_values JOIN live USING (server_id)
    WHERE snapshot_ts - earlier > INTERVAL 20 SECOND AND earlier < tick AND tick < snapshot_ts
      AND job = 'app' AND metric NOT IN ('time', 'timestamp'))
SELECT server_id, snapshot_ts, source, CAST(count(metric) AS INT) AS n_metrics,
       coalesce(string_agg(metric || '=' || value_text, ',' ORDER BY metric), '') AS pairs
FROM held GROUP BY server_id, snapshot_ts, source
