WITH baselines AS (
    SELECT server_id, metric, avg(num) AS mean, stddev_pop(num) AS spread
    FROM samples WHERE job = 'app' AND num IS NOT NULL AND NOT ends_with(metric, '_total')
    GROUP BY ALL HAVING count(*) >= 30 AND min(num) < max(num))
SELECT server_id, partition_no, msg_offset, metric, snapshot_ts, num AS value_num, (num - mean) / spread AS z_score
FROM snapshot_values JOIN baselines USING (server_id, metric) WHERE abs(z_score) > 3.29
