SELECT server_id, metric, ts, value_text, 'history' AS source
FROM (FROM samples WHERE ts < TIMESTAMP '2025-03-02 12:00:00'
      QUALIFY series_id = min(series_id) OVER (PARTITION BY server_id, metric))
WHERE job = 'app'
UNION ALL
SELECT server_id, metric, snapshot_ts, value_text, 'live'
FROM snapshot_values WHERE is_first AND snapshot_ts >= TIMESTAMP '2025-03-02 12:00:00'
