WITH steps AS (
    SELECT *, CAST(ts AS DATE) AS sample_day,
           max(ts) OVER (PARTITION BY server_id, instance, CAST(ts AS DATE) ORDER BY old_ts, ts
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM counter_steps WHERE metric = 'jvm_gc_pause_seconds_total' AND instance IS NOT NULL),
days AS (
    SELECT sample_day, server_id, instance, sum(increase) AS pause_s,
           sum(greatest(epoch_ms(ts) - epoch_ms(greatest(old_ts, covered_until)), 0)) / 1000 AS covered_s
    FROM steps GROUP BY ALL)
SELECT sample_day,
       CAST(row_number() OVER (PARTITION BY sample_day ORDER BY pause_s / covered_s DESC, server_id,
       instance) AS INT) AS place,
       server_id, instance, pause_s / covered_s AS overhead, pause_s
FROM days QUALIFY place <= 10
