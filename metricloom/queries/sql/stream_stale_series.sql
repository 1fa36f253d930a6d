WITH counted AS (
    SELECT *, lag(ts) OVER w AS earlier, lead(ts) OVER w AS later, ts + INTERVAL 5 MINUTE AS expiry
    FROM (SELECT DISTINCT series_id, server_id, ts, value_text FROM timely_samples)
    WINDOW w AS (PARTITION BY series_id ORDER BY ts))
SELECT series_id, ts AS event_ts, 'live' AS event, server_id, ts AS sample_ts, value_text
FROM counted WHERE earlier IS NULL OR earlier < ts - INTERVAL 5 MINUTE
UNION ALL
SELECT series_id, expiry, 'stale', server_id, ts, value_text
FROM counted WHERE (later IS NULL OR later > expiry) AND expiry <= (SELECT max(ts) FROM counted)
