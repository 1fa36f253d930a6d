WITH gauges AS (
    SELECT *, lead(ts) OVER w AS next_ts, lead(num) OVER w AS next_num, epoch_ms(next_ts) - epoch_ms(ts) AS span_ms
    FROM samples WHERE num <> -1 AND NOT ends_with(metric, '_total') WINDOW w AS (PARTITION BY series_id ORDER BY ts))
SELECT series_id, ts AS grid_ts, server_id, metric, num AS value_num, CAST(0 AS BIGINT) AS span_ms
FROM gauges WHERE epoch_ms(ts) % 15000 = 0
UNION ALL
SELECT series_id, grid_ts, server_id, metric, num + (next_num - num) * ((epoch_ms(grid_ts) - epoch_ms(ts)) / span_ms),
       span_ms
FROM (SELECT *, unnest(range(time_bucket(INTERVAL 15 SECOND, ts), next_ts, INTERVAL 15 SECOND)) AS grid_ts
      FROM gauges WHERE span_ms <= 300000)
WHERE grid_ts > ts
