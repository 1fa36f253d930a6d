SELECT series_id, server_id, metric, job, instance, ts AS sample_ts,
       epoch_ms(TIMESTAMP '2025-03-03') - epoch_ms(ts) AS age_ms, value_text,
       series_id = min(series_id) OVER (PARTITION BY server_id, metric) AS is_first
FROM samples WHERE ts > TIMESTAMP '2025-03-02 23:55:00' AND ts <= TIMESTAMP '2025-03-03'
QUALIFY ts = max(ts) OVER (PARTITION BY series_id)
