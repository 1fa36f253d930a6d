SELECT server_id, tick, metric, series_pos, job, instance, ts, epoch_ms(ts) - epoch_ms(tick) AS lag_ms,
       value_text, num AS value_num
FROM fetched WHERE kind = 'instant' AND is_used
