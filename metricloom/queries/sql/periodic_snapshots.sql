WITH covered AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 10 SECOND, ts), ts + INTERVAL 5 MINUTE, INTERVAL 10 SECOND)) AS tick
    FROM raw_samples)
SELECT series_id, tick, max(ts) AS sample_ts, arg_max(value_text, ts) AS value_text
FROM covered WHERE ts <= tick GROUP BY series_id, tick
