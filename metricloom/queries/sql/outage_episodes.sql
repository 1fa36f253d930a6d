WITH scrapes AS (
    SELECT *, min(ts) FILTER (value_text = '1') OVER (PARTITION BY series_id ORDER BY ts DESC) AS recovered_at
    FROM samples WHERE metric = 'up' AND value_text IN ('0', '1'))
SELECT series_id, min(ts) AS down_from, max(ts) AS last_down, recovered_at, server_id, job, instance,
       count(*) AS n_failed,
       epoch_ms(recovered_at) - epoch_ms(min(ts)) AS outage_ms
FROM scrapes WHERE value_text = '0' GROUP BY series_id, recovered_at, server_id, job, instance
